WITH l AS (SELECT i.seller_id, i.order_id, i.price FROM mkt_order_items i JOIN mkt_orders o ON i.order_id = o.order_id WHERE o.order_status IN ('delivered','shipped','processing','invoiced','approved')),
s AS (SELECT seller_id, SUM(price) AS gmv, COUNT(*) AS lines, COUNT(DISTINCT order_id) AS orders FROM l GROUP BY 1),
p AS (SELECT DISTINCT seller_id, order_id FROM l),
r AS (SELECT order_id, COUNT(*) AS n, COUNT(*) FILTER (WHERE review_score >= 4) AS pos FROM (SELECT review_id, order_id, review_score FROM (
  SELECT *, row_number() OVER (PARTITION BY review_id, order_id
    ORDER BY review_creation_date ASC NULLS LAST, review_answer_timestamp ASC NULLS LAST, review_score ASC) AS rn
  FROM mkt_reviews) WHERE rn = 1) GROUP BY 1),
v AS (SELECT p.seller_id,
  COUNT(*) FILTER (WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL AND o.order_estimated_delivery_date IS NOT NULL
    AND o.order_delivered_customer_date <= o.order_estimated_delivery_date) AS on_time,
  COUNT(*) FILTER (WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL AND o.order_estimated_delivery_date IS NOT NULL) AS assessed,
  AVG(CASE WHEN o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
    THEN date_diff('day', CAST(o.order_purchase_timestamp AS DATE), CAST(o.order_delivered_customer_date AS DATE)) END) AS avg_delivery_days,
  SUM(r.n) AS reviews, SUM(r.pos) AS pos
  FROM p JOIN mkt_orders o ON p.order_id = o.order_id LEFT JOIN r ON p.order_id = r.order_id GROUP BY 1)
SELECT s.seller_id, s.gmv, s.lines, s.orders, CAST(v.on_time AS DOUBLE) / NULLIF(v.assessed, 0) AS on_time_rate, v.avg_delivery_days,
  CAST(v.pos AS DOUBLE) / NULLIF(v.reviews, 0) AS csat
FROM s LEFT JOIN v ON s.seller_id = v.seller_id
