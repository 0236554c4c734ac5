SELECT p.product_id, COALESCE(t.product_category_name_english, 'uncategorized') AS product_category_name, p.product_category_name AS product_category_name_pt,
  CASE WHEN COALESCE(t.product_category_name_english, 'uncategorized') IN ('computers_accessories', 'electronics', 'computers', 'tablets_printing_image', 'telephony', 'consoles_games', 'fixed_telephony', 'signaling_and_security') THEN 'Electronics'
  WHEN COALESCE(t.product_category_name_english, 'uncategorized') IN ('furniture_decor', 'garden_tools', 'housewares', 'bed_bath_table', 'home_confort', 'home_comfort_2', 'home_construction', 'kitchen_dining_laundry_garden_furniture', 'furniture_living_room', 'furniture_bedroom', 'furniture_mattress_and_upholstery', 'office_furniture', 'bathroom_items') THEN 'Home & Living'
  WHEN COALESCE(t.product_category_name_english, 'uncategorized') IN ('health_beauty', 'perfumery', 'diapers_and_hygiene') THEN 'Health & Beauty'
  WHEN COALESCE(t.product_category_name_english, 'uncategorized') IN ('sports_leisure', 'fashion_sport') THEN 'Sports & Leisure'
  WHEN COALESCE(t.product_category_name_english, 'uncategorized') IN ('fashion_bags_accessories', 'fashion_shoes', 'fashion_underwear_beach', 'fashion_male_clothing', 'fashion_childrens_clothes', 'watches_gifts', 'luggage_accessories', 'cool_stuff') THEN 'Fashion & Accessories'
  WHEN COALESCE(t.product_category_name_english, 'uncategorized') IN ('auto', 'industry_commerce_and_business') THEN 'Auto & Industry'
  WHEN COALESCE(t.product_category_name_english, 'uncategorized') IN ('food', 'drinks', 'food_drink') THEN 'Food & Drink'
  WHEN COALESCE(t.product_category_name_english, 'uncategorized') IN ('books_general_interest', 'books_technical', 'books_imported', 'dvds_blu_ray', 'cds_dvds_musicals', 'music', 'arts_and_craftmanship') THEN 'Books & Media'
  WHEN COALESCE(t.product_category_name_english, 'uncategorized') IN ('baby', 'toys') THEN 'Baby & Toys'
  WHEN COALESCE(t.product_category_name_english, 'uncategorized') IN ('construction_tools_construction', 'construction_tools_lights', 'construction_tools_safety', 'construction_tools_garden') THEN 'Tools & Construction'
  WHEN COALESCE(t.product_category_name_english, 'uncategorized') IN ('pet_shop') THEN 'Pet'
  WHEN COALESCE(t.product_category_name_english, 'uncategorized') IN ('stationery', 'party_supplies') THEN 'Stationery & Party'
  ELSE 'Other' END AS product_department,
  p.product_weight_g, p.product_length_cm, p.product_height_cm, p.product_width_cm, p.product_photos_qty
  FROM mkt_products p LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name
