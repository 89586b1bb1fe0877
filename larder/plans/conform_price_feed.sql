WITH x AS (SELECT feed_row, coalesce(active_price, '') AS ap, coalesce(price, '') AS pp,
                  regexp_replace(coalesce(brand_description, ''), '^\s+|\s+$', '', 'g') AS b,
                  regexp_replace(coalesce(size_description, ''), '^\s+|\s+$', '', 'g') AS s,
                  regexp_replace(coalesce(expanded_description, ''), '^\s+|\s+$', '', 'g') AS e,
                  regexp_replace(coalesce(pos_description, ''), '^\s+|\s+$', '', 'g') AS p,
                  regexp_replace(regexp_replace(regexp_replace(coalesce(upc_code, ''), '^\s+|\s+$', '', 'g'), '^`', ''), '[^0-9]', '', 'g') AS u,
                  regexp_replace(regexp_replace(regexp_replace(coalesce(alt_upc_code, ''), '^\s+|\s+$', '', 'g'), '^`', ''), '[^0-9]', '', 'g') AS au
           FROM price_feed),
y AS (SELECT *, regexp_replace(CASE WHEN ap <> '' THEN ap ELSE pp END, '^\s+|\s+$', '', 'g') AS pt FROM x),
z AS (SELECT *, CASE WHEN regexp_full_match(pt, '[0-9]+(\.[0-9]*)?|\.[0-9]+') THEN TRY_CAST(pt AS DECIMAL(38,10)) END AS pv FROM y)
SELECT CAST(feed_row AS BIGINT) AS feed_row, b AS brand,
       regexp_replace(CASE WHEN length(s) > 0 AND ends_with(lower(e), lower(s)) THEN e[1:length(e) - length(s)] ELSE e END,
                      '^\s+|\s+$', '', 'g') AS description,
       s AS size, e AS expanded, p AS pos, u AS upc, au AS alt_upc, CAST(round(pv, 4) AS DECIMAL(18,4)) AS price
FROM z WHERE pv > 0 AND (b <> '' OR e <> '')
