WITH e AS (SELECT item_code, regexp_replace(b, '^\s+|\s+$', '', 'g') AS barcode, i
           FROM item_master, unnest(barcodes) WITH ORDINALITY AS u(b, i)),
k AS (SELECT * FROM e WHERE barcode IS NOT NULL AND barcode <> '')
SELECT item_code, CAST(row_number() OVER (PARTITION BY item_code ORDER BY i) AS INTEGER) AS idx, barcode,
       CASE length(regexp_replace(barcode, '[^0-9]', '', 'g')) WHEN 12 THEN 'UPC-A' WHEN 13 THEN 'EAN' ELSE 'Code-128' END AS barcode_type
FROM k
