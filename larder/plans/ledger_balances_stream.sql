SELECT item_code, warehouse, CAST(coalesce(sum(actual_qty) FILTER (WHERE NOT is_cancelled), 0) AS DECIMAL(18,4)) AS balance,
       count(*) FILTER (WHERE NOT is_cancelled) AS live_entries,
       max(posting_ts) FILTER (WHERE NOT is_cancelled) AS last_posting_ts
FROM stock_ledger GROUP BY 1, 2
