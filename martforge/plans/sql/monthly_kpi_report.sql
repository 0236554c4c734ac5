WITH om AS (SELECT strftime(((o.order_purchase_timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'America/Sao_Paulo'), '%Y-%m') AS month, COUNT(*) FILTER (WHERE o.order_status IN ('delivered','shipped','processing','invoiced','approved')) AS order_count, COUNT(*) FILTER (WHERE o.order_status = 'canceled') AS canceled,
  COUNT(*) FILTER (WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL AND o.order_estimated_delivery_date IS NOT NULL AND o.order_delivered_customer_date <= o.order_estimated_delivery_date) AS on_time,
  COUNT(*) FILTER (WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL AND o.order_estimated_delivery_date IS NOT NULL) AS assessed FROM mkt_orders o GROUP BY 1),
lm AS (SELECT strftime(((o.order_purchase_timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'America/Sao_Paulo'), '%Y-%m') AS month, SUM(i.price) AS gmv, SUM(i.price + i.freight_value) AS tov, COUNT(DISTINCT i.order_id) AS n, COUNT(DISTINCT i.seller_id) AS sellers FROM mkt_order_items i JOIN mkt_orders o ON i.order_id = o.order_id WHERE o.order_status IN ('delivered','shipped','processing','invoiced','approved') GROUP BY 1),
rm AS (SELECT strftime(((o.order_purchase_timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'America/Sao_Paulo'), '%Y-%m') AS month, COUNT(*) FILTER (WHERE r.review_score >= 4) AS pos, COUNT(*) AS reviews FROM (SELECT review_id, order_id, review_score, review_creation_date, review_answer_timestamp FROM (
  SELECT *, row_number() OVER (PARTITION BY review_id, order_id
    ORDER BY review_creation_date ASC NULLS LAST, review_answer_timestamp ASC NULLS LAST, review_score ASC) AS rn
  FROM mkt_reviews) WHERE rn = 1) r JOIN mkt_orders o ON r.order_id = o.order_id GROUP BY 1),
nm AS (SELECT strftime(MIN(((o.order_purchase_timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'America/Sao_Paulo')), '%Y-%m') AS month FROM mkt_orders o JOIN mkt_customers c ON o.customer_id = c.customer_id GROUP BY c.customer_unique_id),
nc AS (SELECT month, COUNT(*) AS new_customers FROM nm GROUP BY 1)
SELECT om.month, COALESCE(lm.gmv, 0) AS gmv, COALESCE(lm.tov, 0) AS tov, om.order_count, CAST(lm.gmv AS DOUBLE) / NULLIF(lm.n, 0) AS aov,
  CAST(om.canceled AS DOUBLE) / NULLIF(om.order_count + om.canceled, 0) AS cancellation_rate, CAST(om.on_time AS DOUBLE) / NULLIF(om.assessed, 0) AS on_time_rate,
  CAST(rm.pos AS DOUBLE) / NULLIF(rm.reviews, 0) AS csat, COALESCE(lm.sellers, 0) AS active_sellers, COALESCE(nc.new_customers, 0) AS new_customers
FROM om LEFT JOIN lm ON om.month = lm.month LEFT JOIN rm ON om.month = rm.month LEFT JOIN nc ON om.month = nc.month
