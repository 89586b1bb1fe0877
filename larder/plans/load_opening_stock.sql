WITH r AS (SELECT sheet_file, src_row, regexp_replace(coalesce(upc, ''), '^\s+|\s+$', '', 'g') AS t,
                  regexp_replace(coalesce(cases_on_hand, ''), '^\s+|\s+$', '', 'g') AS c,
                  regexp_replace(coalesce(our_cost, ''), '^\s+|\s+$', '', 'g') AS o FROM stock_sheet),
rk AS (SELECT *, CASE WHEN regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN trunc(TRY_CAST(t AS DECIMAL(38,10))) END AS k,
              CASE WHEN regexp_full_match(c, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN trunc(TRY_CAST(c AS DECIMAL(38,10))) END AS qty,
              CASE WHEN regexp_full_match(o, '[0-9]+(\.[0-9]*)?|\.[0-9]+') THEN TRY_CAST(o AS DECIMAL(38,10)) END AS cost FROM r),
last AS (SELECT k, arg_max_null(qty, (sheet_file, src_row)) AS qty, arg_max_null(cost, (sheet_file, src_row)) AS cost FROM rk
         WHERE qty >= 1 AND k IS NOT NULL GROUP BY k),
ib AS (SELECT item_code, i, CASE WHEN regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN trunc(TRY_CAST(t AS DECIMAL(38,10))) END AS k
       FROM (SELECT item_code, i, regexp_replace(coalesce(bc, ''), '^\s+|\s+$', '', 'g') AS t FROM item_master, unnest(barcodes) WITH ORDINALITY AS u(bc, i)))
SELECT item_code, 'Main Store - QW' AS warehouse, TIMESTAMP '2025-07-01 08:00:00' AS posting_ts,
       CAST(arg_max_null(qty, i) AS DECIMAL(18,4)) AS qty,
       CAST(arg_max_null(CASE WHEN cost > 0 THEN round(cost, 4) ELSE 1 END, i) AS DECIMAL(18,4)) AS valuation_rate
FROM ib JOIN last USING (k) GROUP BY item_code
