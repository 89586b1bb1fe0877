WITH e AS (SELECT DISTINCT ON (event_id) * FROM doc_events WHERE doctype = 'Customer' AND action = 'save'),
l AS (SELECT *, lag(status) OVER (PARTITION BY doc_name ORDER BY seq) AS prev, row_number() OVER (PARTITION BY doc_name ORDER BY seq) AS rn FROM e),
f AS (SELECT event_id, seq, doc_name AS customer, regexp_replace(email, '^\s+|\s+$', '', 'g') AS email FROM l
      WHERE status = 'Approved' AND (rn = 1 OR prev IS DISTINCT FROM 'Approved')),
k AS (SELECT *, lower(email) AS k, coalesce(email, '') <> '' AS has_email FROM f),
first AS (SELECT k, min(seq) AS first_seq FROM k WHERE has_email GROUP BY k),
o AS (SELECT k.*, CASE WHEN NOT has_email THEN 'no_email'
                       WHEN k.k IN (SELECT lower(name) FROM app_users) THEN 'reset'
                       WHEN seq = first.first_seq THEN 'create' ELSE 'reset' END AS outcome
      FROM k LEFT JOIN first USING (k))
SELECT o.event_id, o.customer, o.email, o.outcome,
       CASE WHEN outcome = 'create' THEN CASE WHEN strpos(c.customer_name, ' ') > 0 THEN c.customer_name[1:strpos(c.customer_name, ' ') - 1] ELSE c.customer_name END END AS first_name,
       CASE WHEN outcome = 'create' AND strpos(c.customer_name, ' ') > 0 THEN c.customer_name[strpos(c.customer_name, ' ') + 1:] END AS last_name
FROM o LEFT JOIN customer_accounts c ON c.name = o.customer
