WITH g AS (
  SELECT CAST(date_trunc('week', i.posting_date) AS DATE) AS week, l.item_code,
         CAST(round(sum(l.amount), 2) AS DECIMAL(18,2)) AS revenue
  FROM invoice_lines l JOIN sales_invoices i ON l.parent = i.name
  WHERE i.docstatus = 1 GROUP BY 1, 2)
SELECT week, CAST(row_number() OVER (PARTITION BY week ORDER BY revenue DESC, item_code) AS INTEGER) AS rank,
       item_code, revenue
FROM g QUALIFY rank <= 20
