SELECT rt.is_intra_state, COUNT(*) AS orders, AVG(date_diff('day', CAST(o.order_purchase_timestamp AS DATE), CAST(o.order_delivered_customer_date AS DATE))) AS avg_days FROM mkt_orders o JOIN (SELECT DISTINCT i.order_id, c.customer_state = s.seller_state AS is_intra_state
  FROM mkt_order_items i JOIN mkt_orders o2 ON i.order_id = o2.order_id LEFT JOIN mkt_customers c ON o2.customer_id = c.customer_id
  LEFT JOIN mkt_sellers s ON i.seller_id = s.seller_id) rt ON o.order_id = rt.order_id
  WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL AND ((o.order_purchase_timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'America/Sao_Paulo') >= TIMESTAMP '2017-10-01' AND ((o.order_purchase_timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'America/Sao_Paulo') < TIMESTAMP '2018-01-01' GROUP BY 1
