WITH p AS (SELECT DISTINCT item_code, warehouse FROM bins),
s AS (SELECT item_code, warehouse, sum(actual_qty) AS q, arg_max(entry_id, (posting_ts, entry_id)) AS last_entry_id
      FROM stock_ledger WHERE NOT is_cancelled AND posting_ts <= TIMESTAMP '2026-03-31 23:59:59' GROUP BY 1, 2)
SELECT p.item_code, p.warehouse, CAST(coalesce(s.q, 0) AS DECIMAL(18,4)) AS qty_as_of, s.last_entry_id
FROM p LEFT JOIN s USING (item_code, warehouse)
