WITH p AS (SELECT seq, payload FROM doc_events WHERE doctype = 'POS Order' AND json_valid(payload)
             AND payload ->> '$.order_guid' IS NOT NULL AND json_type(payload, '$.items') = 'ARRAY'),
f AS (SELECT payload ->> '$.order_guid' AS order_guid, arg_min(payload, seq) AS payload FROM p GROUP BY 1),
it AS (SELECT order_guid, payload, unnest(from_json(payload -> '$.items', '["JSON"]')) AS item,
              generate_subscripts(from_json(payload -> '$.items', '["JSON"]'), 1) AS line_no FROM f),
t AS (SELECT DISTINCT item_code FROM item_master WHERE is_stock_item)
SELECT order_guid, CAST(line_no AS INTEGER) AS line_no, CAST(payload ->> '$.closed_at' AS TIMESTAMP) AS closed_at,
       coalesce(payload ->> '$.customer', 'CUST-00001') AS customer, payload ->> '$.revenue_center' AS revenue_center,
       payload ->> '$.payment_type' AS payment_type, item ->> '$.plu' AS item_code,
       CAST(item ->> '$.qty' AS DECIMAL(18,4)) AS qty, CAST(item ->> '$.price' AS DECIMAL(18,4)) AS price,
       CAST(round(CAST(item ->> '$.qty' AS DECIMAL(18,4)) * CAST(item ->> '$.price' AS DECIMAL(18,4)), 2) AS DECIMAL(18,2)) AS amount,
       (item ->> '$.plu') IN (SELECT item_code FROM t) AS tracked
FROM it
