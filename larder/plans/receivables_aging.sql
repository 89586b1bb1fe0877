WITH x AS (SELECT customer, outstanding_amount AS amt, DATE '2026-06-30' - due_date AS d
           FROM sales_invoices WHERE docstatus = 1 AND outstanding_amount > 0)
SELECT customer,
  CAST(round(coalesce(sum(amt) FILTER (WHERE d <= 30), 0), 2) AS DECIMAL(18,2)) AS bucket_0_30,
  CAST(round(coalesce(sum(amt) FILTER (WHERE d BETWEEN 31 AND 60), 0), 2) AS DECIMAL(18,2)) AS bucket_31_60,
  CAST(round(coalesce(sum(amt) FILTER (WHERE d BETWEEN 61 AND 90), 0), 2) AS DECIMAL(18,2)) AS bucket_61_90,
  CAST(round(coalesce(sum(amt) FILTER (WHERE d > 90), 0), 2) AS DECIMAL(18,2)) AS bucket_90_plus,
  CAST(round(sum(amt), 2) AS DECIMAL(18,2)) AS total_outstanding
FROM x GROUP BY customer
