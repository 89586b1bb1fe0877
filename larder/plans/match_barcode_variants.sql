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
src AS (
  SELECT 'f' || feed_row AS id, upc AS d FROM feed UNION ALL
  SELECT 'f' || feed_row, alt_upc FROM feed UNION ALL
  SELECT 'i' || item_code || '|' || CAST(i AS VARCHAR), regexp_replace(regexp_replace(regexp_replace(coalesce(bc, ''), '^\s+|\s+$', '', 'g'), '^`', ''), '[^0-9]', '', 'g')
  FROM item_master, unnest(barcodes) WITH ORDINALITY AS u(bc, i) WHERE NOT disabled),
cand AS (
  SELECT id, 1 AS vpos, d AS v FROM src UNION ALL
  SELECT id, 2, ltrim(d, '0') FROM src UNION ALL
  SELECT id, 3, CASE WHEN length(d) >= 2 THEN d[1:length(d) - 2] END FROM src UNION ALL
  SELECT id, 4, CASE WHEN length(d) >= 3 THEN ltrim(d[1:length(d) - 2], '0') END FROM src UNION ALL
  SELECT id, 5, CASE WHEN length(d) >= 12 THEN right(d, 12) END FROM src UNION ALL
  SELECT id, 6, CASE WHEN length(d) >= 11 THEN right(d, 11) END FROM src),
fv AS (SELECT DISTINCT CAST(substr(id, 2) AS BIGINT) AS feed_row, v FROM cand WHERE id LIKE 'f%' AND v IS NOT NULL AND v <> ''),
owners AS (SELECT v, min(feed_row) AS feed_row, count(DISTINCT feed_row) AS competing_rows FROM fv GROUP BY v),
iv AS (SELECT split_part(substr(id, 2), '|', 1) AS item_code, CAST(split_part(id, '|', 2) AS BIGINT) AS bpos,
              v, min(vpos) AS vpos FROM cand WHERE id LIKE 'i%' AND v IS NOT NULL AND v <> '' GROUP BY 1, 2, 3),
bcs AS (SELECT item_code, bc AS barcode, i AS bpos FROM item_master, unnest(barcodes) WITH ORDINALITY AS u(bc, i))
SELECT iv.item_code, arg_min(o.feed_row, (iv.bpos, iv.vpos)) AS feed_row, arg_min(b.barcode, (iv.bpos, iv.vpos)) AS barcode,
       arg_min(iv.v, (iv.bpos, iv.vpos)) AS variant, arg_min(o.competing_rows, (iv.bpos, iv.vpos)) AS competing_rows
FROM iv JOIN owners o USING (v) JOIN bcs b ON b.item_code = iv.item_code AND b.bpos = iv.bpos
GROUP BY iv.item_code
