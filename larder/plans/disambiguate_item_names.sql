WITH x AS (SELECT sheet_file, src_row, regexp_replace(coalesce(brand, ''), '^\s+|\s+$', '', 'g') AS b,
  regexp_replace(coalesce(description, ''), '^\s+|\s+$', '', 'g') AS d, regexp_replace(coalesce(size, ''), '^\s+|\s+$', '', 'g') AS s FROM stock_sheet),
y AS (SELECT *, count(*) OVER (PARTITION BY b, d) AS repeats, regexp_replace(b || ' ' || d, '^\s+|\s+$', '', 'g') AS base FROM x)
SELECT sheet_file, CAST(src_row AS BIGINT) AS src_row,
  CASE WHEN repeats > 1 THEN regexp_replace(base || ' ' || s, '^\s+|\s+$', '', 'g') ELSE base END AS item_name, repeats
FROM y
