WITH g AS (SELECT customer, CAST(round(sum(grand_total), 2) AS DECIMAL(18,2)) AS total
           FROM sales_invoices WHERE docstatus = 1 GROUP BY customer)
SELECT CAST(row_number() OVER (ORDER BY total DESC, customer) AS INTEGER) AS rank, customer, total
FROM g QUALIFY rank <= 10
