WITH x AS (SELECT item_code, package_size, regexp_replace(package_size, '^\s+|\s+$', '', 'g') AS t FROM item_master),
y AS (SELECT *, regexp_extract(t, '^([0-9.]+)\s*([A-Za-z\s]+)', 1) AS num,
             lower(regexp_replace(regexp_extract(t, '^([0-9.]+)\s*([A-Za-z\s]+)', 2), '^\s+|\s+$', '', 'g')) AS unit FROM x)
SELECT item_code, package_size,
       CASE WHEN num <> '' AND regexp_full_match(num, '[0-9]*\.?[0-9]*') THEN TRY_CAST(num AS DOUBLE) *
            CASE unit WHEN 'g' THEN 1.0 WHEN 'gr' THEN 1.0 WHEN 'gram' THEN 1.0 WHEN 'grams' THEN 1.0 WHEN 'ml' THEN 1.0
                      WHEN 'kg' THEN 1000.0 WHEN 'l' THEN 1000.0 WHEN 'oz' THEN 28.3495 WHEN 'oz.' THEN 28.3495
                      WHEN 'lb' THEN 453.592 WHEN 'lbs' THEN 453.592 WHEN 'fl oz' THEN 29.5735 END END AS grams
FROM y
