SELECT category, gmv, CAST(gmv AS DOUBLE) / SUM(gmv) OVER () AS share, CAST(row_number() OVER (ORDER BY gmv DESC, category ASC) AS INTEGER) AS rank FROM (
  SELECT COALESCE(pc.category, 'uncategorized') AS category, SUM(i.price) AS gmv FROM mkt_order_items i JOIN mkt_orders o ON i.order_id = o.order_id LEFT JOIN (SELECT p.product_id, COALESCE(t.product_category_name_english, 'uncategorized') AS category
  FROM mkt_products p LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name) pc ON i.product_id = pc.product_id WHERE o.order_status IN ('delivered','shipped','processing','invoiced','approved') GROUP BY 1)
