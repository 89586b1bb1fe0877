WITH RECURSIVE r AS (
  SELECT entry_id, item_code, warehouse, actual_qty AS q,
         row_number() OVER (PARTITION BY item_code, warehouse ORDER BY posting_ts, entry_id) AS rn
  FROM stock_ledger WHERE NOT is_cancelled),
g(item_code, warehouse, rn, entry_id, accepted, bal) AS (
  SELECT item_code, warehouse, rn, entry_id, q >= 0, CAST(CASE WHEN q >= 0 THEN q ELSE 0 END AS DECIMAL(18,4))
  FROM r WHERE rn = 1
  UNION ALL
  SELECT r.item_code, r.warehouse, r.rn, r.entry_id, r.q >= 0 OR g.bal + r.q >= 0,
         CAST(CASE WHEN r.q >= 0 OR g.bal + r.q >= 0 THEN g.bal + r.q ELSE g.bal END AS DECIMAL(18,4))
  FROM g JOIN r ON r.item_code IS NOT DISTINCT FROM g.item_code AND r.warehouse IS NOT DISTINCT FROM g.warehouse
               AND r.rn = g.rn + 1)
SELECT entry_id, item_code, warehouse, accepted, bal AS balance_after FROM g
