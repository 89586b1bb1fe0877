WITH r AS (SELECT sheet_file, CAST(src_row AS BIGINT) AS src_row, regexp_replace(coalesce(brand, ''), '^\s+|\s+$', '', 'g') AS b, regexp_replace(coalesce(description, ''), '^\s+|\s+$', '', 'g') AS d,
                  regexp_replace(coalesce(size, ''), '^\s+|\s+$', '', 'g') AS s, regexp_replace(coalesce(items_per_case, ''), '^\s+|\s+$', '', 'g') AS ipc, regexp_replace(coalesce(upc, ''), '^\s+|\s+$', '', 'g') AS u,
                  CAST(coalesce(CASE WHEN regexp_full_match(regexp_replace(coalesce(cases_on_hand, ''), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                                     THEN TRY_CAST(regexp_replace(coalesce(cases_on_hand, ''), '^\s+|\s+$', '', 'g') AS DECIMAL(38,10)) END, 0) AS DECIMAL(18,4)) AS c
           FROM stock_sheet),
k AS (SELECT *, CASE WHEN b <> '' THEN b || ' - ' || d ELSE d END AS base FROM r WHERE d <> ''),
bc AS (SELECT *, row_number() OVER (PARTITION BY u ORDER BY sheet_file, src_row) AS bn FROM k WHERE u <> ''),
p1 AS (SELECT *, row_number() OVER (PARTITION BY base ORDER BY sheet_file, src_row) AS kk FROM k WHERE u = ''),
p2 AS (SELECT *, row_number() OVER (PARTITION BY base, s ORDER BY sheet_file, src_row) AS m FROM p1 WHERE kk > 1),
p3 AS (SELECT *, row_number() OVER (PARTITION BY base ORDER BY sheet_file, src_row) AS f FROM p2 WHERE m > 2),
codes AS (
  SELECT sheet_file, src_row, CASE WHEN bn = 1 THEN u ELSE u || '-' || bn END AS item_code FROM bc
  UNION ALL SELECT sheet_file, src_row, base FROM p1 WHERE kk = 1
  UNION ALL SELECT sheet_file, src_row, CASE WHEN m = 1 THEN base || ' (' || s || ')' ELSE base || ' [' || s || ']' END FROM p2 WHERE m <= 2
  UNION ALL SELECT sheet_file, src_row, base || ' #' || (f + 1) FROM p3),
cat AS (
SELECT c.item_code, CASE WHEN b <> '' THEN b || ' ' || d ELSE d END AS item_name, nullif(b, '') AS brand, d AS description,
       s AS package_size, ipc AS items_per_case, nullif(u, '') AS barcode,
       CASE WHEN u = '' THEN NULL WHEN length(regexp_replace(u, '[^0-9]', '', 'g')) = 12 THEN 'UPC-A'
            WHEN length(regexp_replace(u, '[^0-9]', '', 'g')) = 13 THEN 'EAN' ELSE 'Code-128' END AS barcode_type,
       k.c AS cases_on_hand, k.sheet_file, k.src_row,
       {category of lower(d)} AS item_group
FROM codes c JOIN k USING (sheet_file, src_row)),
n AS (SELECT *, row_number() OVER (PARTITION BY barcode ORDER BY sheet_file, src_row) AS kk FROM cat WHERE barcode IS NOT NULL),
taken AS (SELECT DISTINCT unnest(barcodes) AS barcode FROM item_master)
SELECT item_code, barcode, CASE WHEN kk = 1 AND barcode NOT IN (SELECT barcode FROM taken) THEN barcode END AS kept_barcode,
       kk > 1 OR barcode IN (SELECT barcode FROM taken) AS dropped
FROM n
