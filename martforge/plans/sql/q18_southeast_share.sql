SELECT CAST(COALESCE(SUM(i.price) FILTER (WHERE c.customer_state IN ('SP','RJ','MG','ES')), 0) AS DOUBLE) / NULLIF(CAST(SUM(i.price) AS DOUBLE), 0) AS share FROM mkt_order_items i JOIN mkt_orders o ON i.order_id = o.order_id LEFT JOIN mkt_customers c ON o.customer_id = c.customer_id WHERE o.order_status IN ('delivered','shipped','processing','invoiced','approved')
