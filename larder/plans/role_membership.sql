SELECT name AS user_name, role_profile_name, list_sort(list_distinct(coalesce(roles, []))) AS roles,
       CAST(len(list_distinct(coalesce(roles, []))) AS INTEGER) AS role_count
FROM app_users WHERE enabled AND user_type <> 'Website User' AND name <> 'Guest'
