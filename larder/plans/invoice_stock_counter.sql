WITH op AS (SELECT item_code, CAST(coalesce(cases_on_hand, 0) AS BIGINT) AS opening FROM item_master),
e AS (SELECT DISTINCT ON (event_id) * FROM doc_events
      WHERE doctype = 'Sales Invoice' AND item_code IS NOT NULL AND qty > 0 AND action IN ('submit', 'cancel')
        AND item_code IN (SELECT item_code FROM op)),
s AS (SELECT item_code, seq, event_id, action,
             CASE WHEN action = 'submit' THEN -CAST(trunc(qty) AS BIGINT) ELSE CAST(trunc(qty) AS BIGINT) END AS d FROM e),
r AS (SELECT *, sum(d) OVER (PARTITION BY item_code ORDER BY seq, event_id ROWS UNBOUNDED PRECEDING) AS run FROM s),
a AS (SELECT item_code, sum(d) AS total, min(run) FILTER (WHERE action = 'submit') AS ms, count(*) AS n FROM r GROUP BY 1)
SELECT item_code, opening, CAST(opening + total - coalesce(least(0, opening + ms), 0) AS BIGINT) AS final_stock, n AS events_applied
FROM a JOIN op USING (item_code)
