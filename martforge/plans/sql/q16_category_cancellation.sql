SELECT category, orders, cancellation_rate FROM (
  SELECT category, COUNT(*) AS orders, CAST(COUNT(*) FILTER (WHERE canceled) AS DOUBLE) / COUNT(*) AS cancellation_rate,
    row_number() OVER (ORDER BY COUNT(*) DESC, category ASC) AS rk FROM (
    SELECT DISTINCT COALESCE(pc.category, 'uncategorized') AS category, o.order_id, o.order_status = 'canceled' AS canceled
    FROM mkt_order_items i JOIN mkt_orders o ON i.order_id = o.order_id LEFT JOIN (SELECT p.product_id, COALESCE(t.product_category_name_english, 'uncategorized') AS category
  FROM mkt_products p LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name) pc ON i.product_id = pc.product_id WHERE o.order_status IN ('delivered','shipped','processing','invoiced','approved') OR o.order_status = 'canceled') GROUP BY 1) WHERE rk <= 10
