WITH b AS (SELECT item_code,
                  regexp_replace(regexp_replace(lower(regexp_replace(coalesce(item_name, ''), '^\s+|\s+$', '', 'g')), '\s+', ' ', 'g'), '[^a-z0-9 ]', '', 'g') AS nk,
                  lower(regexp_replace(coalesce(invoice_alias, ''), ' +$', '')) AS ak FROM item_master),
x AS (SELECT b.item_code, b.nk,
             (SELECT min(o.item_code) FROM b o WHERE o.nk = b.nk AND o.item_code <> b.item_code AND b.nk <> '') AS name_dup,
             (SELECT min(o.item_code) FROM b o WHERE o.ak = b.ak AND o.item_code <> b.item_code AND b.ak <> '') AS alias_dup
      FROM b)
SELECT item_code,
       CASE WHEN nk = '' THEN 'empty_name' WHEN name_dup IS NOT NULL THEN 'duplicate_name' ELSE 'duplicate_alias' END AS violation,
       CASE WHEN nk = '' THEN NULL WHEN name_dup IS NOT NULL THEN name_dup ELSE alias_dup END AS conflict_with
FROM x WHERE nk = '' OR name_dup IS NOT NULL OR alias_dup IS NOT NULL
