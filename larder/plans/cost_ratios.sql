WITH sold AS (
  SELECT item_code, sum(amount) AS revenue, sum(qty) AS qty FROM invoice_lines
  WHERE parent IN (SELECT name FROM sales_invoices WHERE docstatus = 1) GROUP BY item_code),
buy AS (
  SELECT item_code, arg_min(price_list_rate, (-epoch_us(modified), name)) AS buying_rate
  FROM item_prices WHERE price_list = 'Standard Buying' GROUP BY item_code),
grp AS (SELECT item_code, any_value(item_group) AS item_group FROM item_master GROUP BY item_code)
SELECT s.item_code, grp.item_group,
       CAST(round(revenue, 2) AS DECIMAL(18,2)) AS revenue,
       CAST(round(qty * buying_rate, 2) AS DECIMAL(18,2)) AS cost,
       CAST(round(revenue - qty * buying_rate, 2) AS DECIMAL(18,2)) AS gross_profit,
       CASE WHEN revenue <> 0 THEN CAST(qty * buying_rate AS DOUBLE) / CAST(revenue AS DOUBLE) END AS cost_ratio
FROM sold s LEFT JOIN buy USING (item_code) LEFT JOIN grp USING (item_code)
