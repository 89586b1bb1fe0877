WITH r AS (SELECT sheet_file, CAST(src_row AS BIGINT) AS src_row, regexp_replace(coalesce(upc, ''), '^\s+|\s+$', '', 'g') AS u,
                  lower(regexp_replace(coalesce(description, ''), '^\s+|\s+$', '', 'g')) AS ld,
                  regexp_replace(coalesce(cases_on_hand, ''), '^\s+|\s+$', '', 'g') AS c FROM stock_sheet),
rw AS (SELECT *, list_distinct(list_filter(regexp_split_to_array(ld, '\s+'), lambda w: w <> '')) AS ws FROM r),
ib AS (SELECT item_code, src_row AS isrc, bc AS u,
              list_distinct(list_filter(regexp_split_to_array(lower(regexp_replace(coalesce(description, ''), '^\s+|\s+$', '', 'g')), '\s+'), lambda w: w <> '')) AS iws
       FROM item_master, unnest(barcodes) AS t(bc) WHERE bc <> ''),
bm AS (SELECT sheet_file, src_row, arg_min(item_code, (len(list_distinct(list_concat(ws, iws))) - len(list_intersect(ws, iws)), isrc, item_code)) AS bc_item
       FROM rw JOIN ib USING (u) GROUP BY sheet_file, src_row),
dm AS (SELECT lower(regexp_replace(coalesce(description, ''), '^\s+|\s+$', '', 'g')) AS ld, arg_max(item_code, (src_row, item_code)) AS d_item
       FROM item_master GROUP BY 1),
j AS (SELECT rw.sheet_file, rw.src_row, coalesce(bm.bc_item, dm.d_item) AS item_code,
             CAST(coalesce(CASE WHEN regexp_full_match(c, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(c AS DECIMAL(38,10)) END, 0) AS DECIMAL(18,4)) AS counted
      FROM rw LEFT JOIN bm USING (sheet_file, src_row) LEFT JOIN dm ON rw.ld = dm.ld),
k AS (SELECT j.*, CAST(coalesce(i.cases_on_hand, 0) AS DECIMAL(18,4)) AS bk FROM j LEFT JOIN item_master i USING (item_code))
SELECT sheet_file, src_row, item_code, counted,
       CASE WHEN item_code IS NOT NULL THEN bk END AS book,
       CASE WHEN item_code IS NOT NULL THEN CAST(counted - bk AS DECIMAL(18,4)) END AS diff,
       CASE WHEN item_code IS NULL THEN 'unmatched' WHEN counted - bk = 0 THEN 'in_sync' ELSE 'update' END AS status
FROM k
