WITH c AS (SELECT DISTINCT lower(regexp_replace(coalesce(brand, ''), '^\s+|\s+$', '', 'g')) AS catalog_brand FROM item_master),
f AS (SELECT DISTINCT lower(regexp_replace(coalesce(brand_description, ''), '^\s+|\s+$', '', 'g')) AS feed_brand FROM price_feed)
SELECT catalog_brand, feed_brand FROM c, f
WHERE catalog_brand <> '' AND feed_brand <> ''
  AND (contains(catalog_brand, feed_brand) OR contains(feed_brand, catalog_brand)
       OR len(list_filter(regexp_split_to_array(catalog_brand, '\s+'), lambda w: w <> '' AND contains(feed_brand, w))) > 0)
