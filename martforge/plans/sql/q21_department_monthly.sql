SELECT strftime(((o.order_purchase_timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'America/Sao_Paulo'), '%Y-%m') AS month, SUM(i.price) AS gmv, COUNT(DISTINCT i.order_id) AS order_count FROM mkt_order_items i JOIN mkt_orders o ON i.order_id = o.order_id JOIN (SELECT p.product_id, COALESCE(t.product_category_name_english, 'uncategorized') AS category
  FROM mkt_products p LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name) pc ON i.product_id = pc.product_id
  WHERE o.order_status IN ('delivered','shipped','processing','invoiced','approved') AND ((o.order_purchase_timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'America/Sao_Paulo') >= TIMESTAMP '2017-01-01' AND ((o.order_purchase_timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'America/Sao_Paulo') < TIMESTAMP '2018-01-01' AND pc.category IN ('health_beauty', 'perfumery', 'diapers_and_hygiene') GROUP BY 1
