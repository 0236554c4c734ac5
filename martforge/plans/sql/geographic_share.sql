WITH cs AS (SELECT 'customer' AS entity, state FROM (SELECT c.customer_unique_id, arg_max_null(c.customer_state, (o.order_purchase_timestamp IS NOT NULL, o.order_purchase_timestamp, c.customer_id)) AS state
  FROM mkt_customers c LEFT JOIN mkt_orders o ON o.customer_id = c.customer_id GROUP BY 1)), ss AS (SELECT 'seller' AS entity, seller_state AS state FROM mkt_sellers),
a AS (SELECT * FROM cs UNION ALL SELECT * FROM ss),
st AS (SELECT entity, 'state' AS level, state AS area, COUNT(*) AS count FROM a GROUP BY 1, 3),
rg AS (SELECT entity, 'region' AS level, CASE WHEN state IN ('SP','RJ','MG','ES') THEN 'Southeast'
  WHEN state IN ('PR','SC','RS') THEN 'South'
  WHEN state IN ('BA','CE','PE','MA','PB','PI','RN','AL','SE') THEN 'Northeast'
  WHEN state IN ('DF','GO','MT','MS') THEN 'Central-West'
  WHEN state IN ('AM','PA','AC','RO','RR','AP','TO') THEN 'North'
  ELSE 'Unknown' END AS area, COUNT(*) AS count FROM a GROUP BY 1, 3),
u AS (SELECT * FROM st UNION ALL SELECT * FROM rg)
SELECT entity, level, area, count, CAST(count AS DOUBLE) / SUM(count) OVER (PARTITION BY entity, level) AS share FROM u
