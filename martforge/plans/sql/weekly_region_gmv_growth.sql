WITH g AS (SELECT CASE WHEN c.customer_id IS NULL THEN NULL
    WHEN c.customer_state IN ('SP','RJ','MG','ES') THEN 'Southeast' WHEN c.customer_state IN ('PR','SC','RS') THEN 'South'
    WHEN c.customer_state IN ('BA','CE','PE','MA','PB','PI','RN','AL','SE') THEN 'Northeast' WHEN c.customer_state IN ('DF','GO','MT','MS') THEN 'Central-West'
    WHEN c.customer_state IN ('AM','PA','AC','RO','RR','AP','TO') THEN 'North' ELSE 'Unknown' END AS region,
  CAST(date_trunc('week', ((o.order_purchase_timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'America/Sao_Paulo')) AS DATE) AS week, SUM(i.price) AS gmv
  FROM mkt_order_items i JOIN mkt_orders o ON i.order_id = o.order_id LEFT JOIN mkt_customers c ON o.customer_id = c.customer_id
  WHERE o.order_status IN ('delivered','shipped','processing','invoiced','approved') GROUP BY 1, 2),
b AS (SELECT region, MIN(week) AS lo, MAX(week) AS hi FROM g GROUP BY 1),
sp AS (SELECT b.region, CAST(w AS DATE) AS week FROM b, LATERAL (SELECT unnest(generate_series(b.lo, b.hi, INTERVAL 7 DAY)) AS w)),
f AS (SELECT sp.region, sp.week, COALESCE(g.gmv, 0) AS gmv FROM sp LEFT JOIN g ON sp.region IS NOT DISTINCT FROM g.region AND sp.week = g.week)
SELECT region, week, gmv, lag(gmv) OVER (PARTITION BY region ORDER BY week) AS previous_gmv,
  CAST(gmv - lag(gmv) OVER (PARTITION BY region ORDER BY week) AS DOUBLE) / NULLIF(CAST(lag(gmv) OVER (PARTITION BY region ORDER BY week) AS DOUBLE), 0) AS growth
FROM f
