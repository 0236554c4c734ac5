SELECT strftime(((o.order_purchase_timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'America/Sao_Paulo'), '%Y-%m') AS month, COUNT(*) AS orders, AVG(date_diff('day', CAST(o.order_approved_at AS DATE), CAST(o.order_delivered_carrier_date AS DATE))) AS avg_handoff_days FROM mkt_orders o
  WHERE o.order_status = 'delivered' AND o.order_approved_at IS NOT NULL AND o.order_delivered_carrier_date IS NOT NULL GROUP BY 1
