WITH p AS (SELECT role, doctype, origin, unnest([
    {'n': 1, 'action': 'read', 'can': can_read}, {'n': 2, 'action': 'write', 'can': can_write},
    {'n': 3, 'action': 'create', 'can': can_create}, {'n': 4, 'action': 'delete', 'can': can_delete},
    {'n': 5, 'action': 'submit', 'can': can_submit}, {'n': 6, 'action': 'cancel', 'can': can_cancel},
    {'n': 7, 'action': 'report', 'can': can_report}, {'n': 8, 'action': 'export', 'can': can_export},
    {'n': 9, 'action': 'import', 'can': can_import}, {'n': 10, 'action': 'print', 'can': can_print},
    {'n': 11, 'action': 'email', 'can': can_email}]) AS a
  FROM role_permissions WHERE NOT role_disabled),
d AS (SELECT role, doctype, origin, a.n AS n, a.action AS action, bool_or(a.can) AS can FROM p GROUP BY ALL)
SELECT role, doctype, origin, coalesce(list(action ORDER BY n) FILTER (WHERE can), []) AS granted FROM d GROUP BY ALL
