SELECT COUNT(*) AS delivered, COUNT(*) FILTER (WHERE d > 60) AS outliers, AVG(d) AS mean_days_all, AVG(d) FILTER (WHERE d <= 60) AS mean_days_trimmed
  FROM (SELECT date_diff('day', CAST(o.order_purchase_timestamp AS DATE), CAST(o.order_delivered_customer_date AS DATE)) AS d FROM mkt_orders o WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL)
