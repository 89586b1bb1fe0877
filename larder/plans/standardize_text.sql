WITH x AS (SELECT item_code, lower(coalesce(item_name, '')) AS l, coalesce(item_name, '') AS n FROM item_master)
SELECT item_code,
       trim(regexp_replace(regexp_replace(l, '[^\p{L}\p{N}_]', ' ', 'g'), ' +', ' ', 'g')) AS words_key,
       regexp_replace(regexp_replace(l, '\s+', ' ', 'g'), '^ | $', '', 'g') AS space_key,
       regexp_replace(regexp_replace(lower(regexp_replace(n, '^\s+|\s+$', '', 'g')), '\s+', ' ', 'g'), '[^a-z0-9 ]', '', 'g') AS alnum_key
FROM x
