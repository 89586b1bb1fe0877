WITH invoice_moves AS (WITH e AS (SELECT DISTINCT ON (event_id) * FROM doc_events
           WHERE doctype = 'Sales Invoice' AND update_stock AND item_code IS NOT NULL AND warehouse IS NOT NULL AND qty > 0
             AND action IN ('submit', 'cancel')),
s AS (SELECT DISTINCT doc_name, line_idx FROM e WHERE action = 'submit')
SELECT event_id, doc_name, CAST(line_idx AS INTEGER) AS line_idx, item_code, warehouse, action,
       CAST(CASE WHEN action = 'submit' THEN -qty ELSE qty END AS DECIMAL(18,4)) AS qty_change, ts
FROM e WHERE action = 'submit'
   OR EXISTS (SELECT 1 FROM s WHERE s.doc_name IS NOT DISTINCT FROM e.doc_name AND s.line_idx IS NOT DISTINCT FROM e.line_idx)),
lot_moves AS (WITH e AS (SELECT DISTINCT ON (event_id) * FROM doc_events WHERE doctype = 'Item Lot'),
ins AS (SELECT * FROM e WHERE action = 'insert' AND qty > 0),
dels AS (SELECT * FROM e WHERE action = 'delete' AND receipt_docstatus = 1),
rev AS (SELECT d.event_id, d.doc_name, arg_max(i.item_code, i.seq) AS item_code, arg_max(i.warehouse, i.seq) AS warehouse,
               arg_max(i.qty, i.seq) AS qty
        FROM dels d JOIN ins i ON i.doc_name = d.doc_name AND i.seq < d.seq GROUP BY d.event_id, d.doc_name)
SELECT event_id, doc_name, 'receipt' AS kind, item_code, warehouse, CAST(qty AS DECIMAL(18,4)) AS qty_change,
       CAST(1 AS DECIMAL(18,4)) AS valuation_rate FROM ins
UNION ALL
SELECT event_id, doc_name, 'reversal', item_code, warehouse, CAST(-qty AS DECIMAL(18,4)), CAST(1 AS DECIMAL(18,4)) FROM rev),
m AS (SELECT item_code, warehouse, CASE WHEN NOT is_cancelled THEN actual_qty END AS l, NULL AS i, NULL AS r FROM stock_ledger
      UNION ALL SELECT item_code, warehouse, NULL, qty_change, NULL FROM invoice_moves
      UNION ALL SELECT item_code, warehouse, NULL, NULL, qty_change FROM lot_moves WHERE item_code IS NOT NULL AND warehouse IS NOT NULL)
SELECT item_code, warehouse, coalesce(sum(l), 0) AS ledger_qty, coalesce(sum(i), 0) AS invoice_qty, coalesce(sum(r), 0) AS lot_qty,
       coalesce(sum(l), 0) + coalesce(sum(i), 0) + coalesce(sum(r), 0) AS actual_qty
FROM m GROUP BY item_code, warehouse
