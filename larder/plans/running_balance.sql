SELECT entry_id, item_code, warehouse, posting_ts, actual_qty,
       CAST(sum(actual_qty) OVER (PARTITION BY item_code, warehouse ORDER BY posting_ts, entry_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,4)) AS qty_after_transaction
FROM stock_ledger WHERE NOT is_cancelled
