WITH x AS (SELECT sheet_file, src_row,
  regexp_replace(coalesce(brand, ''), '^\s+|\s+$', '', 'g') AS b, regexp_replace(coalesce(description, ''), '^\s+|\s+$', '', 'g') AS d,
  regexp_replace(coalesce(upc, ''), '^\s+|\s+$', '', 'g') AS u, regexp_replace(coalesce(size, ''), '^\s+|\s+$', '', 'g') AS s,
  regexp_replace(coalesce(cases_on_hand, ''), '^\s+|\s+$', '', 'g') AS c, regexp_replace(coalesce(items_per_case, ''), '^\s+|\s+$', '', 'g') AS p,
  regexp_replace(coalesce(our_cost, ''), '^\s+|\s+$', '', 'g') AS o, regexp_replace(coalesce(expiry_date, ''), '^\s+|\s+$', '', 'g') AS e
  FROM stock_sheet)
SELECT sheet_file, CAST(src_row AS BIGINT) AS src_row, b AS brand, d AS description, nullif(u, '') AS upc, s AS size,
  CAST(coalesce(CASE WHEN regexp_full_match(c, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(c AS DECIMAL(38,10)) END, 0) AS DECIMAL(18,4)) AS cases,
  coalesce(CASE WHEN regexp_full_match(p, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trunc(TRY_CAST(p AS DECIMAL(38,10))) AS BIGINT) END, 1) AS pack,
  coalesce(CASE WHEN regexp_full_match(o, '[0-9]+(\.[0-9]*)?|\.[0-9]+') THEN CAST(round(TRY_CAST(o AS DECIMAL(38,10)), 4) AS DECIMAL(18,4)) END, CAST(0 AS DECIMAL(18,4))) AS cost,
  coalesce(CASE WHEN regexp_matches(e, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T].*)?$') THEN CAST(try_strptime(substr(e, 1, 10), '%Y-%m-%d') AS DATE) END,
           CASE WHEN regexp_full_match(e, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(e, '%m/%d/%Y') AS DATE) END) AS expiry
FROM x WHERE b <> '' OR d <> ''
