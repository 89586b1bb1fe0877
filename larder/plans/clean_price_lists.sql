WITH p AS (SELECT *, EXISTS (SELECT 1 FROM item_master i WHERE i.item_code = p.item_code) AS known FROM item_prices p),
k AS (SELECT *, first_value({'name': name, 'rate': price_list_rate}) OVER (
        PARTITION BY item_code, price_list, uom, lower(currency) ORDER BY modified DESC NULLS LAST, name, price_list_rate NULLS FIRST) AS kept FROM p)
SELECT name, item_code, price_list, CAST(price_list_rate AS DECIMAL(18,4)) AS price_list_rate,
       CASE WHEN known THEN 'superseded' ELSE 'unknown_item' END AS reason,
       CASE WHEN known THEN kept.name END AS kept_name, CAST(CASE WHEN known THEN kept.rate END AS DECIMAL(18,4)) AS kept_rate
FROM k WHERE NOT known OR name <> kept.name
