WITH r AS (SELECT sheet_file, CAST(src_row AS BIGINT) AS src_row, regexp_replace(coalesce(upc, ''), '^\s+|\s+$', '', 'g') AS u,
                  lower(regexp_replace(coalesce(description, ''), '^\s+|\s+$', '', 'g')) AS ld,
                  regexp_replace(coalesce(cases_on_hand, ''), '^\s+|\s+$', '', 'g') AS c,
                  regexp_replace(coalesce(our_cost, ''), '^\s+|\s+$', '', 'g') AS o FROM stock_sheet),
rw AS (SELECT *, list_distinct(list_filter(regexp_split_to_array(ld, '\s+'), lambda w: w <> '')) AS ws FROM r),
ib AS (SELECT item_code, src_row AS isrc, bc AS u,
              list_distinct(list_filter(regexp_split_to_array(lower(regexp_replace(coalesce(description, ''), '^\s+|\s+$', '', 'g')), '\s+'), lambda w: w <> '')) AS iws
       FROM item_master, unnest(barcodes) AS t(bc) WHERE bc <> ''),
bm AS (SELECT sheet_file, src_row, arg_min(item_code, (len(list_distinct(list_concat(ws, iws))) - len(list_intersect(ws, iws)), isrc, item_code)) AS bc_item
       FROM rw JOIN ib USING (u) GROUP BY sheet_file, src_row),
dm AS (SELECT lower(regexp_replace(coalesce(description, ''), '^\s+|\s+$', '', 'g')) AS ld, arg_max(item_code, (src_row, item_code)) AS d_item
       FROM item_master GROUP BY 1),
m AS (SELECT rw.sheet_file, rw.src_row, coalesce(bm.bc_item, dm.d_item) AS item_code,
             CAST(coalesce(CASE WHEN regexp_full_match(c, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(c AS DECIMAL(38,10)) END, 0) AS DECIMAL(18,4)) AS counted,
             CASE WHEN regexp_full_match(o, '[0-9]+(\.[0-9]*)?|\.[0-9]+') THEN TRY_CAST(o AS DECIMAL(38,10)) END AS cost
      FROM rw LEFT JOIN bm USING (sheet_file, src_row) LEFT JOIN dm ON rw.ld = dm.ld),
v AS (SELECT m.*, CAST(CASE WHEN cost > 0 THEN round(cost, 4) WHEN i.standard_rate > 0 THEN i.standard_rate
                            WHEN counted > 0 THEN 1 ELSE 0 END AS DECIMAL(18,4)) AS valuation_rate
      FROM m LEFT JOIN item_master i USING (item_code)),
last AS (SELECT item_code, arg_max_null(counted, (sheet_file, src_row)) AS target_qty,
                arg_max_null(valuation_rate, (sheet_file, src_row)) AS valuation_rate
         FROM v WHERE item_code IS NOT NULL GROUP BY item_code),
cur AS (SELECT item_code, sum(actual_qty) AS q FROM bins WHERE warehouse = 'Main Store - QW' GROUP BY item_code),
d AS (SELECT last.item_code, CAST(coalesce(cur.q, 0) AS DECIMAL(18,4)) AS current_qty, CAST(target_qty AS DECIMAL(18,4)) AS target_qty,
             CAST(target_qty - coalesce(cur.q, 0) AS DECIMAL(18,4)) AS delta_qty, valuation_rate
      FROM last LEFT JOIN cur USING (item_code)),
n AS (SELECT *, row_number() OVER (ORDER BY item_code) AS n FROM d WHERE delta_qty <> 0)
SELECT item_code, 'Main Store - QW' AS warehouse, current_qty, target_qty, delta_qty, valuation_rate,
       CAST((n - 1) // 50 + 1 AS INTEGER) AS voucher_seq, CAST((n - 1) % 50 + 1 AS INTEGER) AS line_idx
FROM n
