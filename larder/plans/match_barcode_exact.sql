WITH s AS (SELECT regexp_replace(coalesce(upc, ''), '^\s+|\s+$', '', 'g') AS barcode, sheet_file, src_row FROM stock_sheet),
l AS (SELECT barcode, arg_max(sheet_file, (sheet_file, src_row)) AS sheet_file, arg_max(src_row, (sheet_file, src_row)) AS src_row
      FROM s WHERE barcode <> '' GROUP BY barcode),
b AS (SELECT item_code, bc AS barcode, i FROM item_master, unnest(barcodes) WITH ORDINALITY AS u(bc, i))
SELECT item_code, arg_min(b.barcode, i) AS barcode, arg_min(l.sheet_file, i) AS sheet_file, CAST(arg_min(l.src_row, i) AS BIGINT) AS src_row
FROM b JOIN l USING (barcode) GROUP BY item_code
