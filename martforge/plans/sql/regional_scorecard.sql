WITH dc AS (SELECT CASE WHEN state IN ('SP','RJ','MG','ES') THEN 'Southeast'
  WHEN state IN ('PR','SC','RS') THEN 'South'
  WHEN state IN ('BA','CE','PE','MA','PB','PI','RN','AL','SE') THEN 'Northeast'
  WHEN state IN ('DF','GO','MT','MS') THEN 'Central-West'
  WHEN state IN ('AM','PA','AC','RO','RR','AP','TO') THEN 'North'
  ELSE 'Unknown' END AS region, COUNT(*) AS customers FROM (SELECT c.customer_unique_id, arg_max_null(c.customer_state, (o.order_purchase_timestamp IS NOT NULL, o.order_purchase_timestamp, c.customer_id)) AS state
  FROM mkt_customers c LEFT JOIN mkt_orders o ON o.customer_id = c.customer_id GROUP BY 1) GROUP BY 1),
oo AS (SELECT o.*, CASE WHEN c.customer_state IN ('SP','RJ','MG','ES') THEN 'Southeast'
  WHEN c.customer_state IN ('PR','SC','RS') THEN 'South'
  WHEN c.customer_state IN ('BA','CE','PE','MA','PB','PI','RN','AL','SE') THEN 'Northeast'
  WHEN c.customer_state IN ('DF','GO','MT','MS') THEN 'Central-West'
  WHEN c.customer_state IN ('AM','PA','AC','RO','RR','AP','TO') THEN 'North'
  ELSE 'Unknown' END AS region FROM mkt_orders o JOIN mkt_customers c ON o.customer_id = c.customer_id),
os AS (SELECT region, AVG(CASE WHEN o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL THEN date_diff('day', CAST(o.order_purchase_timestamp AS DATE), CAST(o.order_delivered_customer_date AS DATE)) END) AS avg_delivery_days,
  COUNT(*) FILTER (WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL AND o.order_estimated_delivery_date IS NOT NULL AND o.order_delivered_customer_date <= o.order_estimated_delivery_date) AS on_time,
  COUNT(*) FILTER (WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL AND o.order_estimated_delivery_date IS NOT NULL) AS assessed FROM oo o GROUP BY 1),
ls AS (SELECT o.region, SUM(i.price) AS gmv, SUM(i.freight_value) AS freight FROM mkt_order_items i JOIN oo o ON i.order_id = o.order_id WHERE o.order_status IN ('delivered','shipped','processing','invoiced','approved') GROUP BY 1),
rs AS (SELECT o.region, COUNT(*) FILTER (WHERE r.review_score >= 4) AS pos, COUNT(*) AS reviews FROM (SELECT review_id, order_id, review_score, review_creation_date, review_answer_timestamp FROM (
  SELECT *, row_number() OVER (PARTITION BY review_id, order_id
    ORDER BY review_creation_date ASC NULLS LAST, review_answer_timestamp ASC NULLS LAST, review_score ASC) AS rn
  FROM mkt_reviews) WHERE rn = 1) r JOIN oo o ON r.order_id = o.order_id GROUP BY 1),
rg AS (SELECT region FROM dc UNION SELECT region FROM os)
SELECT rg.region, COALESCE(dc.customers, 0) AS customers, COALESCE(ls.gmv, 0) AS gmv, CAST(COALESCE(ls.gmv, 0) AS DOUBLE) / NULLIF(SUM(COALESCE(ls.gmv, 0)) OVER (), 0) AS gmv_share,
  CAST(ls.freight AS DOUBLE) / NULLIF(CAST(ls.gmv AS DOUBLE), 0) AS freight_ratio, os.avg_delivery_days, CAST(os.on_time AS DOUBLE) / NULLIF(os.assessed, 0) AS on_time_rate,
  CAST(rs.pos AS DOUBLE) / NULLIF(rs.reviews, 0) AS csat
FROM rg LEFT JOIN dc ON rg.region = dc.region LEFT JOIN os ON rg.region = os.region LEFT JOIN ls ON rg.region = ls.region LEFT JOIN rs ON rg.region = rs.region
