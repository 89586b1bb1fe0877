WITH l AS (SELECT item_code, warehouse, coalesce(sum(actual_qty) FILTER (WHERE NOT is_cancelled), 0) AS lq,
                  count(*) FILTER (WHERE NOT is_cancelled) AS live FROM stock_ledger GROUP BY 1, 2),
j AS (SELECT coalesce(b.warehouse, l.warehouse) AS warehouse, b.actual_qty AS bq, b.item_code AS bk, l.item_code AS lk,
             l.lq, l.live FROM bins b FULL JOIN l ON b.item_code = l.item_code AND b.warehouse = l.warehouse)
SELECT warehouse, count(*) FILTER (WHERE bk IS NOT NULL AND bq > 0) AS positive_bins,
       CAST(coalesce(sum(live), 0) AS BIGINT) AS live_entries,
       count(*) FILTER (WHERE bk IS NOT NULL AND lk IS NOT NULL AND bq <> lq) AS mismatched_keys,
       count(*) FILTER (WHERE bk IS NOT NULL AND lk IS NULL) AS bins_without_ledger,
       count(*) FILTER (WHERE lk IS NOT NULL AND bk IS NULL) AS ledger_without_bin
FROM j GROUP BY warehouse
