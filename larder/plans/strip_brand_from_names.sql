WITH x AS (SELECT item_code, coalesce(item_name, '') AS n, coalesce(brand, '') AS b FROM item_master)
SELECT item_code, regexp_replace(CASE WHEN length(b) > 0 AND starts_with(lower(n), lower(b)) THEN substr(n, length(b) + 1) ELSE n END,
                                 '^\s+|\s+$', '', 'g') AS stripped_name
FROM x
