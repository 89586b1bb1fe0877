WITH x AS (SELECT feed_row, coalesce(upc_code, '') AS raw,
                  regexp_replace(coalesce(upc_code, ''), '^\s+|\s+$', '', 'g') AS t FROM price_feed),
d AS (SELECT *, regexp_replace(regexp_replace(t, '^`', ''), '[^0-9]', '', 'g') AS digits FROM x),
v AS (SELECT *, length(digits) AS n,
             [digits, ltrim(digits, '0'),
              CASE WHEN length(digits) >= 2 THEN digits[1:length(digits) - 2] END,
              CASE WHEN length(digits) >= 3 THEN ltrim(digits[1:length(digits) - 2], '0') END,
              CASE WHEN length(digits) >= 12 THEN right(digits, 12) END,
              CASE WHEN length(digits) >= 11 THEN right(digits, 11) END] AS cand FROM d),
w AS (SELECT *, list_filter(cand, lambda c: c IS NOT NULL AND c <> '') AS kept FROM v)
SELECT feed_row, digits,
       ltrim(regexp_replace(raw, '[`\s]', '', 'g'), '0') AS trimmed_key,
       CASE WHEN t = 'None' THEN '' ELSE split_part(t, '.', 1) END AS sheet_key,
       CASE WHEN regexp_full_match(t, '[0-9]+') THEN regexp_replace(t, '^0+(.)', '\1') ELSE t END AS numeric_key,
       list_filter(kept, lambda c, i: NOT list_contains(kept[1:i - 1], c)) AS variants,
       CASE length(digits) WHEN 12 THEN 'UPC-A' WHEN 13 THEN 'EAN' ELSE 'Code-128' END AS barcode_type
FROM w
