WITH r AS (SELECT sheet_file, CAST(src_row AS BIGINT) AS src_row, regexp_replace(coalesce(upc, ''), '^\s+|\s+$', '', 'g') AS u,
                  trim(regexp_replace(lower(coalesce(brand, '') || ' ' || coalesce(description, '')), '\s+', ' ', 'g')) AS kf,
                  trim(regexp_replace(lower(coalesce(description, '')), '\s+', ' ', 'g')) AS kd,
                  regexp_replace(coalesce(cases_on_hand, ''), '^\s+|\s+$', '', 'g') AS c FROM stock_sheet),
rc AS (SELECT *, CAST(coalesce(CASE WHEN regexp_full_match(c, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(c AS DECIMAL(38,10)) END, 0) AS DECIMAL(18,4)) AS cases FROM r),
k1 AS (SELECT trim(regexp_replace(lower(coalesce(item_name, '')), '\s+', ' ', 'g')) AS k, arg_max(item_code, (src_row, item_code)) AS m FROM item_master GROUP BY 1),
k2 AS (SELECT trim(regexp_replace(lower(coalesce(brand, '') || ' ' || coalesce(item_name, '')), '\s+', ' ', 'g')) AS k, arg_max(item_code, (src_row, item_code)) AS m FROM item_master GROUP BY 1),
j AS (SELECT rc.*, coalesce(a.m, b.m, c.m) AS item_code FROM rc LEFT JOIN k1 a ON rc.kf = a.k LEFT JOIN k2 b ON rc.kf = b.k
      LEFT JOIN k1 c ON rc.kd = c.k WHERE rc.cases > 0)
SELECT item_code, CAST(sum(cases) AS DECIMAL(18,4)) AS total_cases, count(*) AS rows_summed,
       arg_min(CASE WHEN u <> '' THEN u END, (u = '', sheet_file, src_row)) AS barcode
FROM j WHERE item_code IS NOT NULL GROUP BY item_code
