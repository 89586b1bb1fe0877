WITH x AS (SELECT sheet_file, src_row,
  regexp_replace(coalesce(description, ''), '^\s+|\s+$', '', 'g') AS d, regexp_replace(coalesce(cases_on_hand, ''), '^\s+|\s+$', '', 'g') AS c,
  regexp_replace(coalesce(upc, ''), '^\s+|\s+$', '', 'g') AS u, regexp_replace(coalesce(our_cost, ''), '^\s+|\s+$', '', 'g') AS o FROM stock_sheet),
r AS (SELECT sheet_file, src_row, list_filter([
  CASE WHEN d = '' THEN 'no_description' END,
  CASE WHEN c <> '' AND NOT regexp_full_match(c, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN 'bad_count' END,
  CASE WHEN regexp_full_match(c, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND TRY_CAST(c AS DECIMAL(38,10)) < 0 THEN 'negative_count' END,
  CASE WHEN u <> '' AND NOT regexp_full_match(u, '[0-9]{8,14}') THEN 'bad_barcode' END,
  CASE WHEN o <> '' AND NOT regexp_full_match(o, '[0-9]+(\.[0-9]*)?|\.[0-9]+') THEN 'bad_cost' END], lambda z: z IS NOT NULL) AS reasons FROM x)
SELECT sheet_file, CAST(src_row AS BIGINT) AS src_row, len(reasons) = 0 AS valid, reasons FROM r
