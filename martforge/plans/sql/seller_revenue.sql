SELECT i.seller_id, COUNT(*) AS lines, COUNT(DISTINCT i.order_id) AS orders, SUM(i.price) AS gmv FROM mkt_order_items i JOIN mkt_orders o ON i.order_id = o.order_id WHERE o.order_status IN ('delivered','shipped','processing','invoiced','approved') GROUP BY 1
