WITH r AS (SELECT sheet_file, src_row, regexp_replace(coalesce(upc, ''), '^\s+|\s+$', '', 'g') AS t,
                  regexp_replace(coalesce(cases_on_hand, ''), '^\s+|\s+$', '', 'g') AS c,
                  regexp_replace(coalesce(expiry_date, ''), '^\s+|\s+$', '', 'g') AS e FROM stock_sheet),
rk AS (SELECT *, CASE WHEN regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN trunc(TRY_CAST(t AS DECIMAL(38,10))) END AS k,
              CASE WHEN regexp_full_match(c, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN trunc(TRY_CAST(c AS DECIMAL(38,10))) END AS qty,
              coalesce(CASE WHEN regexp_matches(e, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T].*)?$') THEN CAST(try_strptime(substr(e, 1, 10), '%Y-%m-%d') AS DATE) END,
                       CASE WHEN regexp_full_match(e, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(e, '%m/%d/%Y') AS DATE) END) AS exp FROM r),
last AS (SELECT k, arg_max_null(qty, (sheet_file, src_row)) AS qty, arg_max_null(exp, (sheet_file, src_row)) AS exp FROM rk
         WHERE qty >= 1 AND k IS NOT NULL GROUP BY k),
ib AS (SELECT item_code, i, CASE WHEN regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN trunc(TRY_CAST(t AS DECIMAL(38,10))) END AS k
       FROM (SELECT item_code, i, regexp_replace(coalesce(bc, ''), '^\s+|\s+$', '', 'g') AS t FROM item_master, unnest(barcodes) WITH ORDINALITY AS u(bc, i)))
SELECT 'BTCH-' || item_code AS batch_name, item_code, arg_max_null(exp, i) AS expiry_date, CAST(arg_max_null(qty, i) AS DECIMAL(18,4)) AS qty,
       DATE '2025-07-01' AS opening_date
FROM ib JOIN last USING (k) GROUP BY item_code
