WITH n AS (WITH s AS (SELECT regexp_replace(coalesce(upc, ''), '^\s+|\s+$', '', 'g') AS barcode, sheet_file, src_row,
                  regexp_replace(coalesce(cases_on_hand, ''), '^\s+|\s+$', '', 'g') AS c FROM stock_sheet),
l AS (SELECT barcode, arg_max(coalesce(CASE WHEN regexp_full_match(c, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trunc(TRY_CAST(c AS DECIMAL(38,10))) AS BIGINT) END, 0),
                              (sheet_file, src_row)) AS n
      FROM s WHERE barcode <> '' GROUP BY barcode),
b AS (SELECT item_code, bc AS barcode, i FROM item_master, unnest(barcodes) WITH ORDINALITY AS u(bc, i)),
m AS (SELECT item_code, arg_min(n, i) AS n FROM b JOIN l USING (barcode) GROUP BY item_code)
SELECT item_code, CASE WHEN m.n IS NOT NULL THEN m.n ELSE cases_on_hand END AS cases_on_hand,
       m.n IS NOT NULL AND (cases_on_hand IS NULL OR cases_on_hand <> m.n) AS changed
FROM item_master LEFT JOIN m USING (item_code))
SELECT i.item_code, 'cases_on_hand' AS field, CAST(i.cases_on_hand AS VARCHAR) AS old_value,
       CAST(n.cases_on_hand AS VARCHAR) AS new_value
FROM item_master i JOIN n USING (item_code) WHERE i.cases_on_hand IS DISTINCT FROM n.cases_on_hand
