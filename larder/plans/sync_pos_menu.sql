WITH feed AS (WITH x AS (SELECT feed_row, coalesce(active_price, '') AS ap, coalesce(price, '') AS pp,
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
FROM z WHERE pv > 0 AND (b <> '' OR e <> '')),
p AS (SELECT *, trim(brand || ' ' || description) AS item_name FROM feed WHERE ltrim(upc, '0') <> ''
      QUALIFY row_number() OVER (PARTITION BY ltrim(upc, '0') ORDER BY feed_row) = 1),
src AS (SELECT feed_row, upc AS d FROM p UNION ALL SELECT feed_row, alt_upc FROM p
        UNION ALL SELECT NULL, regexp_replace(coalesce(b, ''), '[^0-9]', '', 'g') FROM (SELECT unnest(barcodes) AS b FROM item_master)),
v AS (SELECT feed_row, unnest([d, ltrim(d, '0'), CASE WHEN length(d) >= 2 THEN d[1:length(d) - 2] END,
                               CASE WHEN length(d) >= 3 THEN ltrim(d[1:length(d) - 2], '0') END,
                               CASE WHEN length(d) >= 12 THEN right(d, 12) END, CASE WHEN length(d) >= 11 THEN right(d, 11) END]) AS v FROM src),
owned AS (SELECT DISTINCT v FROM v WHERE feed_row IS NULL AND v <> ''),
n AS (SELECT p.*, regexp_replace(regexp_replace(lower(item_name), '\s+', ' ', 'g'), '[^a-z0-9 ]', '', 'g') AS k FROM p
      WHERE feed_row NOT IN (SELECT feed_row FROM v WHERE feed_row IS NOT NULL AND v IN (SELECT v FROM owned))),
taken AS (SELECT DISTINCT regexp_replace(regexp_replace(lower(regexp_replace(coalesce(item_name, ''), '^\s+|\s+$', '', 'g')), '\s+', ' ', 'g'),
                                         '[^a-z0-9 ]', '', 'g') AS k FROM item_master),
o AS (SELECT *, CASE WHEN k = '' THEN 'no_name' WHEN k IN (SELECT k FROM taken) OR row_number() OVER (PARTITION BY k ORDER BY feed_row) > 1
                     THEN 'duplicate_name' ELSE 'created' END AS outcome FROM n)
SELECT feed_row, CASE WHEN outcome = 'created' THEN 'POS-' || CASE WHEN length(ltrim(upc, '0')) < 4 THEN lpad(ltrim(upc, '0'), 4, '0') ELSE ltrim(upc, '0') END END AS item_code,
       item_name, brand, size AS package_size, upc AS barcode, price AS standard_rate, outcome
FROM o
