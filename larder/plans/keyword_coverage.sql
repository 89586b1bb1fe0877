WITH t AS (SELECT DISTINCT trim(regexp_replace(regexp_replace(lower(coalesce(brand, '')), '[^\p{L}\p{N}_]', ' ', 'g'), ' +', ' ', 'g')) AS term FROM item_master),
f AS (SELECT CAST(feed_row AS BIGINT) AS feed_row,
             trim(regexp_replace(regexp_replace(lower(coalesce(brand_description, '')), '[^\p{L}\p{N}_]', ' ', 'g'), ' +', ' ', 'g')) AS a,
             trim(regexp_replace(regexp_replace(lower(coalesce(expanded_description, '')), '[^\p{L}\p{N}_]', ' ', 'g'), ' +', ' ', 'g')) AS b FROM price_feed),
h AS (SELECT term, feed_row FROM t, f WHERE contains(a, term) OR contains(b, term))
SELECT t.term, count(h.feed_row) AS hits,
       coalesce(list_sort((list(h.feed_row ORDER BY h.feed_row) FILTER (WHERE h.feed_row IS NOT NULL))[1:3]), []) AS samples
FROM t LEFT JOIN h USING (term) WHERE t.term <> '' GROUP BY t.term
