SELECT SUM(i.price + i.freight_value) AS tov FROM mkt_order_items i JOIN mkt_orders o ON i.order_id = o.order_id JOIN (SELECT p.product_id, COALESCE(t.product_category_name_english, 'uncategorized') AS category
  FROM mkt_products p LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name) pc ON i.product_id = pc.product_id
  WHERE o.order_status IN ('delivered','shipped','processing','invoiced','approved') AND ((o.order_purchase_timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'America/Sao_Paulo') >= TIMESTAMP '2017-04-01' AND ((o.order_purchase_timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'America/Sao_Paulo') < TIMESTAMP '2017-07-01' AND pc.category IN ('computers_accessories', 'electronics', 'computers', 'tablets_printing_image', 'telephony', 'consoles_games', 'fixed_telephony', 'signaling_and_security')
