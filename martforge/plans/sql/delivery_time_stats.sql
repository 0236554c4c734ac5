SELECT COUNT(*) AS orders, AVG(d) AS mean_days, quantile_cont(d, 0.5) AS median_days, quantile_cont(d, 0.95) AS p95_days, MAX(d) AS max_days
  FROM (SELECT date_diff('day', CAST(o.order_purchase_timestamp AS DATE), CAST(o.order_delivered_customer_date AS DATE)) AS d FROM mkt_orders o WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL)
