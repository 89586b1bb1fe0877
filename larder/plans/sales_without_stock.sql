WITH invoice AS (WITH e AS (SELECT DISTINCT ON (event_id) * FROM doc_events
           WHERE doctype = 'Sales Invoice' AND update_stock AND item_code IS NOT NULL AND warehouse IS NOT NULL AND qty > 0
             AND action IN ('submit', 'cancel')),
s AS (SELECT DISTINCT doc_name, line_idx FROM e WHERE action = 'submit')
SELECT event_id, doc_name, CAST(line_idx AS INTEGER) AS line_idx, item_code, warehouse, action,
       CAST(CASE WHEN action = 'submit' THEN -qty ELSE qty END AS DECIMAL(18,4)) AS qty_change, ts
FROM e WHERE action = 'submit'
   OR EXISTS (SELECT 1 FROM s WHERE s.doc_name IS NOT DISTINCT FROM e.doc_name AND s.line_idx IS NOT DISTINCT FROM e.line_idx)),
lots AS (WITH e AS (SELECT DISTINCT ON (event_id) * FROM doc_events WHERE doctype = 'Item Lot'),
ins AS (SELECT * FROM e WHERE action = 'insert' AND qty > 0),
dels AS (SELECT * FROM e WHERE action = 'delete' AND receipt_docstatus = 1),
rev AS (SELECT d.event_id, d.doc_name, arg_max(i.item_code, i.seq) AS item_code, arg_max(i.warehouse, i.seq) AS warehouse,
               arg_max(i.qty, i.seq) AS qty
        FROM dels d JOIN ins i ON i.doc_name = d.doc_name AND i.seq < d.seq GROUP BY d.event_id, d.doc_name)
SELECT event_id, doc_name, 'receipt' AS kind, item_code, warehouse, CAST(qty AS DECIMAL(18,4)) AS qty_change,
       CAST(1 AS DECIMAL(18,4)) AS valuation_rate FROM ins
UNION ALL
SELECT event_id, doc_name, 'reversal', item_code, warehouse, CAST(-qty AS DECIMAL(18,4)), CAST(1 AS DECIMAL(18,4)) FROM rev),
moves AS (SELECT item_code, warehouse, CAST(posting_ts AS TIMESTAMPTZ) AS ts, actual_qty AS change FROM stock_ledger WHERE NOT is_cancelled
          UNION ALL SELECT item_code, warehouse, ts, qty_change FROM invoice
          UNION ALL SELECT l.item_code, l.warehouse, t.ts, l.qty_change
          FROM lots l JOIN (SELECT event_id, min(ts) AS ts FROM doc_events GROUP BY event_id) t USING (event_id)),
sales AS (SELECT i.event_id, i.doc_name, i.line_idx, i.item_code, i.warehouse, i.ts AS sold_at, CAST(-i.qty_change AS DECIMAL(18,4)) AS qty,
                 CAST(coalesce(sum(m.change), 0) AS DECIMAL(18,4)) AS stock_before
          FROM invoice i LEFT JOIN moves m ON m.item_code = i.item_code AND m.warehouse = i.warehouse AND m.ts < i.ts
          WHERE i.action = 'submit' GROUP BY i.event_id, i.doc_name, i.line_idx, i.item_code, i.warehouse, i.ts, i.qty_change)
SELECT *, CAST(qty - greatest(stock_before, 0) AS DECIMAL(18,4)) AS missing_qty FROM sales WHERE qty > stock_before
