SELECT seller_id, seller_state, CASE WHEN seller_state IN ('SP','RJ','MG','ES') THEN 'Southeast'
  WHEN seller_state IN ('PR','SC','RS') THEN 'South'
  WHEN seller_state IN ('BA','CE','PE','MA','PB','PI','RN','AL','SE') THEN 'Northeast'
  WHEN seller_state IN ('DF','GO','MT','MS') THEN 'Central-West'
  WHEN seller_state IN ('AM','PA','AC','RO','RR','AP','TO') THEN 'North'
  ELSE 'Unknown' END AS seller_region, seller_city, left(lpad(CAST(seller_zip_code_prefix AS VARCHAR), 5, '0'), 5) AS seller_zip_code_prefix FROM mkt_sellers
