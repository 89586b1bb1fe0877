WITH g AS (SELECT item_name, CAST(sum(qty) AS DECIMAL(18,4)) AS qty FROM invoice_lines GROUP BY item_name)
SELECT CAST(row_number() OVER (ORDER BY qty DESC, item_name) AS INTEGER) AS rank, item_name, qty
FROM g QUALIFY rank <= 10
