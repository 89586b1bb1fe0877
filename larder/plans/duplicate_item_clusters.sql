WITH RECURSIVE m AS (
  SELECT item_code, 'b:' || bc AS g FROM item_master, unnest(barcodes) AS t(bc)
  UNION
  SELECT item_code, 'n:' || trim(regexp_replace(lower(coalesce(item_name, '')), '\s+', ' ', 'g')) FROM item_master),
e AS (SELECT DISTINCT a.item_code AS a, b.item_code AS b FROM m a JOIN m b USING (g)),
reach(a, b) AS (SELECT a, b FROM e UNION SELECT reach.a, e.b FROM reach JOIN e ON reach.b = e.a),
c AS (SELECT a AS item_code, min(b) AS cluster_id, count(DISTINCT b) AS cluster_size FROM reach GROUP BY a)
SELECT item_code, cluster_id, cluster_size FROM c WHERE cluster_size >= 2
