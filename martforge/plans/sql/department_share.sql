SELECT department, gmv, CAST(gmv AS DOUBLE) / SUM(gmv) OVER () AS share, CAST(row_number() OVER (ORDER BY gmv DESC, department ASC) AS INTEGER) AS rank FROM (
  SELECT CASE WHEN COALESCE(pc.category, 'uncategorized') IN ('computers_accessories', 'electronics', 'computers', 'tablets_printing_image', 'telephony', 'consoles_games', 'fixed_telephony', 'signaling_and_security') THEN 'Electronics'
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
  ELSE 'Other' END AS department, SUM(i.price) AS gmv FROM mkt_order_items i JOIN mkt_orders o ON i.order_id = o.order_id LEFT JOIN (SELECT p.product_id, COALESCE(t.product_category_name_english, 'uncategorized') AS category
  FROM mkt_products p LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name) pc ON i.product_id = pc.product_id WHERE o.order_status IN ('delivered','shipped','processing','invoiced','approved') GROUP BY 1)
