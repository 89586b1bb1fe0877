WITH rate AS (
  SELECT item_code, arg_min(price_list_rate, (-epoch_us(modified), name)) AS rate
  FROM item_prices WHERE price_list = 'Standard Selling' GROUP BY item_code),
stock AS (
  SELECT item_code, sum(actual_qty) AS stock FROM bins
  WHERE warehouse = 'Main Store - QW' GROUP BY item_code),
exp AS (
  SELECT item_code, min(expiry_date) AS nearest_expiry FROM item_lots
  WHERE expiry_date >= DATE '2026-06-30' GROUP BY item_code),
i AS (
  SELECT *, CASE WHEN items_per_case IS NULL THEN 1
                 ELSE coalesce(TRY_CAST(nullif(regexp_extract(items_per_case, '^\s*([0-9]+(\.[0-9]+)?)', 1), '') AS DECIMAL(38,10)), 0) END AS pack
  FROM item_master WHERE NOT disabled)
SELECT i.item_code, item_name, brand, item_group,
       coalesce(barcodes[1], '') AS barcode,
       coalesce(items_per_case, '') AS items_per_case,
       coalesce(package_size, '') AS package_size,
       CAST(coalesce(stock, 0) AS DECIMAL(18,4)) AS cases_on_hand,
       CAST(coalesce(round(rate, 2), 0) AS DECIMAL(18,2)) AS price_per_item,
       CAST(coalesce(round(rate * pack, 2), 0) AS DECIMAL(18,2)) AS price_per_case,
       nearest_expiry
FROM i LEFT JOIN stock USING (item_code) LEFT JOIN rate USING (item_code) LEFT JOIN exp USING (item_code)
