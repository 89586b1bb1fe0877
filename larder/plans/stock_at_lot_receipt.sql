SELECT l.name AS lot, l.item_code, l.warehouse, l.received_date,
       CAST(coalesce(sum(g.actual_qty), 0) AS DECIMAL(18,4)) AS qty_as_of,
       max_by(g.entry_id, (g.posting_ts, g.entry_id)) AS last_entry_id
FROM (SELECT *, row_number() OVER () AS n FROM item_lots WHERE received_date IS NOT NULL AND warehouse IS NOT NULL) l
LEFT JOIN stock_ledger g ON NOT g.is_cancelled AND g.item_code = l.item_code AND g.warehouse = l.warehouse AND g.posting_ts <= l.received_date
GROUP BY l.n, l.name, l.item_code, l.warehouse, l.received_date
