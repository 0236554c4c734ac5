SELECT COUNT(*) AS orders, COUNT(*) FILTER (WHERE ns >= 2) AS multi_seller_orders,
  CAST(COUNT(*) FILTER (WHERE ns >= 2) AS DOUBLE) / NULLIF(COUNT(*), 0) AS rate
  FROM (SELECT i.order_id, COUNT(DISTINCT i.seller_id) AS ns FROM mkt_order_items i JOIN mkt_orders o ON i.order_id = o.order_id WHERE o.order_status IN ('delivered','shipped','processing','invoiced','approved') GROUP BY 1)
