WITH g AS (
  SELECT l.item_code, l.item_name, CAST(round(sum(l.amount), 2) AS DECIMAL(18,2)) AS revenue,
         CAST(round(sum(l.qty), 2) AS DECIMAL(18,2)) AS qty_sold
  FROM invoice_lines l
  WHERE l.parent IN (SELECT name FROM sales_invoices WHERE docstatus = 1
                     AND posting_date >= DATE '2026-06-01' AND posting_date < DATE '2026-07-01')
  GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, item_code, item_name) AS INTEGER) AS rank, *
FROM g QUALIFY rank <= 10
