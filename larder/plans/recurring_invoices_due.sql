SELECT name, reference_document, frequency, next_schedule_date, owner FROM auto_repeats
WHERE NOT disabled AND status = 'Active' AND reference_doctype = 'Sales Invoice'
  AND next_schedule_date BETWEEN DATE '2026-06-30' AND DATE '2026-07-07'
