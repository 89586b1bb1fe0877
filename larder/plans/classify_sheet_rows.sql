WITH x AS (SELECT sheet_file, src_row, regexp_replace(coalesce(brand, ''), '^\s+|\s+$', '', 'g') AS brand, regexp_replace(coalesce(description, ''), '^\s+|\s+$', '', 'g') AS description FROM stock_sheet)
SELECT sheet_file, src_row, brand, description,
  {category of lower(description)} AS description_category,
  {category of lower(brand || ' ' || description)} AS brand_description_category
FROM x
