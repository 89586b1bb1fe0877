WITH r AS (SELECT sheet_file, CAST(src_row AS BIGINT) AS src_row, regexp_replace(coalesce(brand, ''), '^\s+|\s+$', '', 'g') AS b, regexp_replace(coalesce(description, ''), '^\s+|\s+$', '', 'g') AS d,
                  regexp_replace(coalesce(size, ''), '^\s+|\s+$', '', 'g') AS s, regexp_replace(coalesce(upc, ''), '^\s+|\s+$', '', 'g') AS u, regexp_replace(coalesce(cases_on_hand, ''), '^\s+|\s+$', '', 'g') AS c, regexp_replace(coalesce(items_per_case, ''), '^\s+|\s+$', '', 'g') AS p, regexp_replace(coalesce(our_cost, ''), '^\s+|\s+$', '', 'g') AS o
           FROM stock_sheet),
k AS (SELECT * FROM r WHERE b <> '' OR d <> ''),
n AS (SELECT *, count(*) OVER (PARTITION BY b, d) AS reps, regexp_replace(b || ' ' || d, '^\s+|\s+$', '', 'g') AS base FROM k),
g AS (SELECT *, CASE WHEN reps > 1 THEN regexp_replace(base || ' ' || s, '^\s+|\s+$', '', 'g') ELSE base END AS item_name,
             {category of lower(b || ' ' || d)} AS g FROM n),
x AS (SELECT *, CASE g WHEN 'Beans & Pulses' THEN 'BEAN' WHEN 'Rice & Grains' THEN 'GRAIN' WHEN 'Oils & Ghee' THEN 'OIL' WHEN 'Beverages' THEN 'BEV' WHEN 'Snacks & Sweets' THEN 'SNACK' WHEN 'Nuts & Seeds' THEN 'NUT' WHEN 'Dairy & Cheese' THEN 'DAIRY' WHEN 'Spices & Herbs' THEN 'SPICE' WHEN 'Pickles & Olives' THEN 'PICKLE' WHEN 'Pasta & Noodles' THEN 'PASTA' WHEN 'Condiments & Sauces' THEN 'COND' WHEN 'Charcoal' THEN 'CHAR' WHEN 'General' THEN 'GEN' ELSE 'ITEM' END AS prefix FROM g),
y AS (SELECT *, row_number() OVER (PARTITION BY prefix ORDER BY sheet_file, src_row) AS num,
             CASE WHEN u <> '' THEN row_number() OVER (PARTITION BY u ORDER BY sheet_file, src_row) END AS first_use FROM x),
taken AS (SELECT DISTINCT unnest(barcodes) AS bc FROM item_master)
SELECT prefix || '-' || lpad(CAST(num AS VARCHAR), 4, '0') AS item_code, item_name, nullif(b, '') AS brand, d AS description,
       g AS item_group, s AS package_size,
       coalesce(CASE WHEN regexp_full_match(p, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trunc(TRY_CAST(p AS DECIMAL(38,10))) AS BIGINT) END, 1) AS items_per_case,
       CAST(trunc(CAST(coalesce(CASE WHEN regexp_full_match(c, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(c AS DECIMAL(38,10)) END, 0) AS DECIMAL(18,4))) AS BIGINT) AS cases_on_hand,
       coalesce(CASE WHEN regexp_full_match(o, '[0-9]+(\.[0-9]*)?|\.[0-9]+') THEN CAST(round(TRY_CAST(o AS DECIMAL(38,10)), 4) AS DECIMAL(18,4)) END,
                CAST(0 AS DECIMAL(18,4))) AS standard_rate,
       CASE WHEN u <> '' AND first_use = 1 AND u NOT IN (SELECT bc FROM taken) THEN u END AS barcode,
       sheet_file, src_row
FROM y
