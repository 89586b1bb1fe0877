SELECT DISTINCT regexp_replace(coalesce(brand, ''), '^\s+|\s+$', '', 'g') AS brand FROM stock_sheet
WHERE regexp_replace(coalesce(brand, ''), '^\s+|\s+$', '', 'g') <> ''
  AND regexp_replace(coalesce(brand, ''), '^\s+|\s+$', '', 'g') NOT IN
      (SELECT regexp_replace(coalesce(brand, ''), '^\s+|\s+$', '', 'g') FROM item_master)
