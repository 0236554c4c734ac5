SELECT md5(i.order_id || '-' || CAST(i.order_item_id AS VARCHAR)) AS order_item_pk, i.order_id, i.order_item_id, i.product_id, i.seller_id,
  o.customer_id, c.customer_unique_id, o.order_status, o.order_status IN ('delivered','shipped','processing','invoiced','approved') AS is_completed, o.order_purchase_timestamp AS purchased_at, ((o.order_purchase_timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'America/Sao_Paulo') AS purchased_at_sao_paulo,
  c.customer_state, CASE WHEN c.customer_id IS NULL THEN NULL ELSE CASE WHEN c.customer_state IN ('SP','RJ','MG','ES') THEN 'Southeast'
  WHEN c.customer_state IN ('PR','SC','RS') THEN 'South'
  WHEN c.customer_state IN ('BA','CE','PE','MA','PB','PI','RN','AL','SE') THEN 'Northeast'
  WHEN c.customer_state IN ('DF','GO','MT','MS') THEN 'Central-West'
  WHEN c.customer_state IN ('AM','PA','AC','RO','RR','AP','TO') THEN 'North'
  ELSE 'Unknown' END END AS customer_region,
  s.seller_state, CASE WHEN s.seller_id IS NULL THEN NULL ELSE CASE WHEN s.seller_state IN ('SP','RJ','MG','ES') THEN 'Southeast'
  WHEN s.seller_state IN ('PR','SC','RS') THEN 'South'
  WHEN s.seller_state IN ('BA','CE','PE','MA','PB','PI','RN','AL','SE') THEN 'Northeast'
  WHEN s.seller_state IN ('DF','GO','MT','MS') THEN 'Central-West'
  WHEN s.seller_state IN ('AM','PA','AC','RO','RR','AP','TO') THEN 'North'
  ELSE 'Unknown' END END AS seller_region, c.customer_state = s.seller_state AS is_intra_state,
  COALESCE(pc.category, 'uncategorized') AS product_category_name, CASE WHEN COALESCE(pc.category, 'uncategorized') IN ('computers_accessories', 'electronics', 'computers', 'tablets_printing_image', 'telephony', 'consoles_games', 'fixed_telephony', 'signaling_and_security') THEN 'Electronics'
  WHEN COALESCE(pc.category, 'uncategorized') IN ('furniture_decor', 'garden_tools', 'housewares', 'bed_bath_table', 'home_confort', 'home_comfort_2', 'home_construction', 'kitchen_dining_laundry_garden_furniture', 'furniture_living_room', 'furniture_bedroom', 'furniture_mattress_and_upholstery', 'office_furniture', 'bathroom_items') THEN 'Home & Living'
  WHEN COALESCE(pc.category, 'uncategorized') IN ('health_beauty', 'perfumery', 'diapers_and_hygiene') THEN 'Health & Beauty'
  WHEN COALESCE(pc.category, 'uncategorized') IN ('sports_leisure', 'fashion_sport') THEN 'Sports & Leisure'
  WHEN COALESCE(pc.category, 'uncategorized') IN ('fashion_bags_accessories', 'fashion_shoes', 'fashion_underwear_beach', 'fashion_male_clothing', 'fashion_childrens_clothes', 'watches_gifts', 'luggage_accessories', 'cool_stuff') THEN 'Fashion & Accessories'
  WHEN COALESCE(pc.category, 'uncategorized') IN ('auto', 'industry_commerce_and_business') THEN 'Auto & Industry'
  WHEN COALESCE(pc.category, 'uncategorized') IN ('food', 'drinks', 'food_drink') THEN 'Food & Drink'
  WHEN COALESCE(pc.category, 'uncategorized') IN ('books_general_interest', 'books_technical', 'books_imported', 'dvds_blu_ray', 'cds_dvds_musicals', 'music', 'arts_and_craftmanship') THEN 'Books & Media'
  WHEN COALESCE(pc.category, 'uncategorized') IN ('baby', 'toys') THEN 'Baby & Toys'
  WHEN COALESCE(pc.category, 'uncategorized') IN ('construction_tools_construction', 'construction_tools_lights', 'construction_tools_safety', 'construction_tools_garden') THEN 'Tools & Construction'
  WHEN COALESCE(pc.category, 'uncategorized') IN ('pet_shop') THEN 'Pet'
  WHEN COALESCE(pc.category, 'uncategorized') IN ('stationery', 'party_supplies') THEN 'Stationery & Party'
  ELSE 'Other' END AS product_department,
  i.price AS gmv_amount, i.freight_value AS freight_amount, i.price + i.freight_value AS tov_amount
  FROM mkt_order_items i LEFT JOIN mkt_orders o ON i.order_id = o.order_id LEFT JOIN mkt_customers c ON o.customer_id = c.customer_id
  LEFT JOIN mkt_sellers s ON i.seller_id = s.seller_id LEFT JOIN (SELECT p.product_id, COALESCE(t.product_category_name_english, 'uncategorized') AS category
  FROM mkt_products p LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name) pc ON i.product_id = pc.product_id
