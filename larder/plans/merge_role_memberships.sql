WITH e AS (SELECT DISTINCT name AS user_name, unnest(roles) AS role FROM app_users),
w AS (SELECT name AS user_name, 'Stock User' AS role FROM app_users WHERE enabled AND user_type = 'System User')
SELECT user_name, role, false AS added FROM e
UNION ALL
SELECT user_name, role, true AS added FROM w WHERE (user_name, role) NOT IN (SELECT (user_name, role) FROM e)
