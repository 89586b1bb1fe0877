WITH e AS (SELECT DISTINCT ON (event_id) * FROM doc_events WHERE doctype = 'Item Lot'),
ins AS (SELECT * FROM e WHERE action = 'insert' AND qty > 0),
dels AS (SELECT * FROM e WHERE action = 'delete' AND receipt_docstatus = 1),
rev AS (SELECT d.event_id, d.doc_name, arg_max(i.item_code, i.seq) AS item_code, arg_max(i.warehouse, i.seq) AS warehouse,
               arg_max(i.qty, i.seq) AS qty
        FROM dels d JOIN ins i ON i.doc_name = d.doc_name AND i.seq < d.seq GROUP BY d.event_id, d.doc_name)
SELECT event_id, doc_name, 'receipt' AS kind, item_code, warehouse, CAST(qty AS DECIMAL(18,4)) AS qty_change,
       CAST(1 AS DECIMAL(18,4)) AS valuation_rate FROM ins
UNION ALL
SELECT event_id, doc_name, 'reversal', item_code, warehouse, CAST(-qty AS DECIMAL(18,4)), CAST(1 AS DECIMAL(18,4)) FROM rev
