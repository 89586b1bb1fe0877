WITH e AS (SELECT DISTINCT ON (event_id) * FROM doc_events
           WHERE doctype = 'Sales Invoice' AND update_stock AND item_code IS NOT NULL AND warehouse IS NOT NULL AND qty > 0
             AND action IN ('submit', 'cancel')),
s AS (SELECT DISTINCT doc_name, line_idx FROM e WHERE action = 'submit')
SELECT event_id, doc_name, CAST(line_idx AS INTEGER) AS line_idx, item_code, warehouse, action,
       CAST(CASE WHEN action = 'submit' THEN -qty ELSE qty END AS DECIMAL(18,4)) AS qty_change, ts
FROM e WHERE action = 'submit'
   OR EXISTS (SELECT 1 FROM s WHERE s.doc_name IS NOT DISTINCT FROM e.doc_name AND s.line_idx IS NOT DISTINCT FROM e.line_idx)
