SELECT * FROM (
  SELECT entry_id, item_code, warehouse, posting_ts, actual_qty, is_cancelled,
         CAST(row_number() OVER (PARTITION BY item_code, warehouse ORDER BY posting_ts DESC, entry_id DESC) AS INTEGER) AS rank
  FROM stock_ledger) WHERE rank <= 5
