SELECT seller_state, orders, avg_days FROM (
  SELECT st.seller_state, COUNT(*) AS orders, AVG(date_diff('day', CAST(o.order_approved_at AS DATE), CAST(o.order_delivered_carrier_date AS DATE))) AS avg_days, row_number() OVER (ORDER BY COUNT(*) DESC, st.seller_state ASC NULLS FIRST) AS rk
  FROM mkt_orders o JOIN (SELECT DISTINCT i.order_id, s.seller_state FROM mkt_order_items i LEFT JOIN mkt_sellers s ON i.seller_id = s.seller_id) st ON o.order_id = st.order_id
  WHERE o.order_status = 'delivered' AND o.order_approved_at IS NOT NULL AND o.order_delivered_carrier_date IS NOT NULL GROUP BY 1) WHERE rk <= 10
