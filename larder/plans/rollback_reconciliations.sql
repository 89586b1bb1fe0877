WITH l AS (SELECT item_code, warehouse,
                  count(*) FILTER (WHERE voucher_type = 'Stock Reconciliation' AND CAST(posting_ts AS DATE) = DATE '2025-07-01') AS removed,
                  sum(actual_qty) FILTER (WHERE NOT (voucher_type = 'Stock Reconciliation' AND CAST(posting_ts AS DATE) = DATE '2025-07-01') AND NOT is_cancelled) AS q
           FROM stock_ledger GROUP BY 1, 2)
SELECT b.item_code, b.warehouse, CAST(coalesce(l.removed, 0) AS BIGINT) AS removed_entries,
       CAST(coalesce(l.q, 0) AS DECIMAL(18,4)) AS actual_qty
FROM bins b LEFT JOIN l USING (item_code, warehouse)
