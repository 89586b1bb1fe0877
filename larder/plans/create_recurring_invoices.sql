WITH i AS (SELECT name, min({'customer': customer, 'grand_total': grand_total}) AS r FROM sales_invoices GROUP BY name),
due AS (SELECT a.*, i.r FROM auto_repeats a JOIN i ON i.name = a.reference_document
        WHERE NOT disabled AND status = 'Active' AND reference_doctype = 'Sales Invoice' AND next_schedule_date <= DATE '2026-06-30'),
steps AS (SELECT d.name, d.next_schedule_date AS start, CASE frequency
              WHEN 'Daily' THEN next_schedule_date + to_days(CAST(k AS INTEGER))
              WHEN 'Weekly' THEN next_schedule_date + to_days(CAST(7 * k AS INTEGER))
              WHEN 'Monthly' THEN next_schedule_date + to_months(CAST(k AS INTEGER))
              WHEN 'Quarterly' THEN next_schedule_date + to_months(CAST(3 * k AS INTEGER))
              WHEN 'Yearly' THEN next_schedule_date + to_months(CAST(12 * k AS INTEGER)) END AS date
          FROM due d, range(1, 2000) AS t(k)),
after AS (SELECT name, start, min(date) AS date FROM steps WHERE date > DATE '2026-06-30' GROUP BY name, start),
n AS (SELECT parent, count(*) AS lines FROM invoice_lines GROUP BY parent)
SELECT d.name AS schedule, 4999 + row_number() OVER (ORDER BY d.next_schedule_date, d.name) AS invoice_no, d.reference_document,
       d.r.customer AS customer, d.r.grand_total AS grand_total, coalesce(n.lines, 0) AS line_count, CAST(after.date AS DATE) AS next_date
FROM due d LEFT JOIN after ON after.name = d.name AND after.start = d.next_schedule_date LEFT JOIN n ON n.parent = d.reference_document
