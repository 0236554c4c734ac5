SELECT s.seller_state, c.customer_state, COUNT(*) AS lines, SUM(i.price) AS gmv,
  CAST(COUNT(*) AS DOUBLE) / SUM(COUNT(*)) OVER () AS line_share, s.seller_state = c.customer_state AS is_intra_state
  FROM mkt_order_items i JOIN mkt_orders o ON i.order_id = o.order_id LEFT JOIN mkt_customers c ON o.customer_id = c.customer_id LEFT JOIN mkt_sellers s ON i.seller_id = s.seller_id
  WHERE o.order_status IN ('delivered','shipped','processing','invoiced','approved') GROUP BY 1, 2
