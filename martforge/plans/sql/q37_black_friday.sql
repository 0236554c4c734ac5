WITH sp AS (SELECT * FROM (VALUES ('2017-10'), ('2017-11'), ('2017-12')) t(month)),
g AS (SELECT strftime(((o.order_purchase_timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'America/Sao_Paulo'), '%Y-%m') AS month, SUM(i.price) AS gmv FROM mkt_order_items i JOIN mkt_orders o ON i.order_id = o.order_id WHERE o.order_status IN ('delivered','shipped','processing','invoiced','approved') GROUP BY 1),
oc AS (SELECT strftime(((o.order_purchase_timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'America/Sao_Paulo'), '%Y-%m') AS month, COUNT(*) AS order_count FROM mkt_orders o WHERE o.order_status IN ('delivered','shipped','processing','invoiced','approved') GROUP BY 1),
cs AS (SELECT strftime(((o.order_purchase_timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'America/Sao_Paulo'), '%Y-%m') AS month, CAST(COUNT(*) FILTER (WHERE r.review_score >= 4) AS DOUBLE) / COUNT(*) AS csat FROM (SELECT review_id, order_id, review_score, review_creation_date, review_answer_timestamp FROM (
  SELECT *, row_number() OVER (PARTITION BY review_id, order_id
    ORDER BY review_creation_date ASC NULLS LAST, review_answer_timestamp ASC NULLS LAST, review_score ASC) AS rn
  FROM mkt_reviews) WHERE rn = 1) r JOIN mkt_orders o ON r.order_id = o.order_id GROUP BY 1)
SELECT sp.month, COALESCE(g.gmv, 0) AS gmv, COALESCE(oc.order_count, 0) AS order_count, cs.csat FROM sp LEFT JOIN g ON sp.month = g.month LEFT JOIN oc ON sp.month = oc.month LEFT JOIN cs ON sp.month = cs.month
