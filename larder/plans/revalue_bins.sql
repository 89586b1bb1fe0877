WITH live AS (SELECT * FROM stock_ledger WHERE NOT is_cancelled),
s AS (SELECT item_code, warehouse, sum(actual_qty) AS stock FROM live GROUP BY ALL),
r AS (SELECT *, sum(actual_qty) OVER (PARTITION BY item_code, warehouse ORDER BY posting_ts DESC, entry_id DESC
                                      ROWS UNBOUNDED PRECEDING) - actual_qty AS before FROM live WHERE actual_qty > 0),
u AS (SELECT r.*, least(greatest(stock - before, 0), actual_qty) AS used FROM r JOIN s USING (item_code, warehouse)),
v AS (SELECT item_code, warehouse, sum(used * coalesce(valuation_rate, 0)) AS value,
             sum(CASE WHEN valuation_rate IS NULL THEN used ELSE 0 END) AS unrated, min(posting_ts) AS oldest
      FROM u WHERE used > 0 GROUP BY ALL)
SELECT b.item_code, b.warehouse, CAST(coalesce(stock, 0) AS DECIMAL(18,4)) AS actual_qty, CAST(b.stock_value AS DECIMAL(18,4)) AS old_stock_value,
       CAST(coalesce(round(value, 4), 0) AS DECIMAL(18,4)) AS stock_value,
       CAST(coalesce(round(CAST(value AS DOUBLE) / CAST(stock AS DOUBLE), 4), 0) AS DECIMAL(18,4)) AS valuation_rate,
       CAST(coalesce(unrated, 0) AS DECIMAL(18,4)) AS qty_without_rate, oldest AS oldest_receipt
FROM bins b LEFT JOIN s USING (item_code, warehouse) LEFT JOIN v USING (item_code, warehouse)
