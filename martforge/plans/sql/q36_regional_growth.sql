WITH g AS (SELECT CASE WHEN c.customer_id IS NULL THEN NULL ELSE CASE WHEN c.customer_state IN ('SP','RJ','MG','ES') THEN 'Southeast'
  WHEN c.customer_state IN ('PR','SC','RS') THEN 'South'
  WHEN c.customer_state IN ('BA','CE','PE','MA','PB','PI','RN','AL','SE') THEN 'Northeast'
  WHEN c.customer_state IN ('DF','GO','MT','MS') THEN 'Central-West'
  WHEN c.customer_state IN ('AM','PA','AC','RO','RR','AP','TO') THEN 'North'
  ELSE 'Unknown' END END AS region, (CAST(year(((o.order_purchase_timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'America/Sao_Paulo')) AS VARCHAR) || '-Q' || CAST(quarter(((o.order_purchase_timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'America/Sao_Paulo')) AS VARCHAR)) AS quarter, SUM(i.price) AS gmv FROM mkt_order_items i JOIN mkt_orders o ON i.order_id = o.order_id LEFT JOIN mkt_customers c ON o.customer_id = c.customer_id WHERE o.order_status IN ('delivered','shipped','processing','invoiced','approved') AND ((o.order_purchase_timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'America/Sao_Paulo') >= TIMESTAMP '2016-10-01' AND ((o.order_purchase_timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'America/Sao_Paulo') < TIMESTAMP '2018-01-01' GROUP BY 1, 2),
rg AS (SELECT DISTINCT region FROM g WHERE quarter LIKE '2017-%'),
qs AS (SELECT * FROM (VALUES ('2016-Q4'), ('2017-Q1'), ('2017-Q2'), ('2017-Q3'), ('2017-Q4')) t(quarter)),
f AS (SELECT rg.region, qs.quarter, COALESCE(g.gmv, 0) AS gmv FROM rg CROSS JOIN qs LEFT JOIN g ON rg.region IS NOT DISTINCT FROM g.region AND qs.quarter = g.quarter),
gr AS (SELECT region, quarter, gmv, CAST(gmv - lag(gmv) OVER (PARTITION BY region ORDER BY quarter) AS DOUBLE) / NULLIF(CAST(lag(gmv) OVER (PARTITION BY region ORDER BY quarter) AS DOUBLE), 0) AS growth FROM f)
SELECT region, quarter, gmv, growth, CAST(row_number() OVER (PARTITION BY quarter ORDER BY growth DESC NULLS LAST, region ASC NULLS FIRST) AS INTEGER) AS rank FROM gr WHERE quarter <> '2016-Q4'
