SELECT strftime(((o.order_purchase_timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'America/Sao_Paulo'), '%Y-%m') AS month, COUNT(*) AS assessed, COUNT(*) FILTER (WHERE o.order_delivered_customer_date <= o.order_estimated_delivery_date) AS on_time,
  CAST(COUNT(*) FILTER (WHERE o.order_delivered_customer_date <= o.order_estimated_delivery_date) AS DOUBLE) / COUNT(*) AS on_time_rate
  FROM mkt_orders o WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL AND o.order_estimated_delivery_date IS NOT NULL GROUP BY 1
