WITH x AS (SELECT item_code, items_per_case,
                  regexp_replace(items_per_case, '^\s+|\s+$', '', 'g') AS t FROM item_master)
SELECT item_code, items_per_case,
       CASE WHEN items_per_case IS NULL THEN NULL
            ELSE CAST(coalesce(TRY_CAST(nullif(regexp_extract(items_per_case, '^\s*([0-9]+(\.[0-9]+)?)', 1), '') AS DECIMAL(38,10)), 0) AS DECIMAL(18,4)) END AS prefix_pack,
       CAST(coalesce(CASE WHEN regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(t AS DECIMAL(38,10)) END, 0) AS DECIMAL(18,4)) AS whole_pack,
       coalesce(CASE WHEN regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trunc(TRY_CAST(t AS DECIMAL(38,10))) AS BIGINT) END, 1) AS sheet_pack
FROM x
