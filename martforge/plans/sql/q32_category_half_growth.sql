SELECT category, h1_gmv, h2_gmv, growth, CAST(row_number() OVER (ORDER BY growth DESC NULLS LAST, category ASC) AS INTEGER) AS rank FROM (
  SELECT category, h1_gmv, h2_gmv, CAST(h2_gmv - h1_gmv AS DOUBLE) / NULLIF(CAST(h1_gmv AS DOUBLE), 0) AS growth FROM (
  SELECT COALESCE(pc.category, 'uncategorized') AS category,
    COALESCE(SUM(i.price) FILTER (WHERE ((o.order_purchase_timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'America/Sao_Paulo') < TIMESTAMP '2017-07-01'), 0) AS h1_gmv,
    COALESCE(SUM(i.price) FILTER (WHERE ((o.order_purchase_timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'America/Sao_Paulo') >= TIMESTAMP '2017-07-01'), 0) AS h2_gmv
  FROM mkt_order_items i JOIN mkt_orders o ON i.order_id = o.order_id LEFT JOIN (SELECT p.product_id, COALESCE(t.product_category_name_english, 'uncategorized') AS category
  FROM mkt_products p LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name) pc ON i.product_id = pc.product_id WHERE o.order_status IN ('delivered','shipped','processing','invoiced','approved') AND ((o.order_purchase_timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'America/Sao_Paulo') >= TIMESTAMP '2017-01-01' AND ((o.order_purchase_timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'America/Sao_Paulo') < TIMESTAMP '2018-01-01' GROUP BY 1))
