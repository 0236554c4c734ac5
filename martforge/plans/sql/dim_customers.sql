WITH j AS (SELECT c.*, o.order_purchase_timestamp AS ts, o.order_status FROM mkt_customers c LEFT JOIN mkt_orders o ON o.customer_id = c.customer_id),
a AS (SELECT customer_unique_id,
  arg_max_null(customer_state, (ts IS NOT NULL, ts, customer_id)) AS customer_state, arg_max_null(customer_city, (ts IS NOT NULL, ts, customer_id)) AS customer_city,
  arg_max_null(customer_zip_code_prefix, (ts IS NOT NULL, ts, customer_id)) AS zip, MIN(ts) AS first_purchased_at, MAX(ts) AS last_purchased_at,
  COUNT(DISTINCT CASE WHEN order_status IN ('delivered','shipped','processing','invoiced','approved') THEN customer_id END) AS completed_order_count FROM j GROUP BY 1)
SELECT customer_unique_id, customer_state, CASE WHEN customer_state IN ('SP','RJ','MG','ES') THEN 'Southeast'
  WHEN customer_state IN ('PR','SC','RS') THEN 'South'
  WHEN customer_state IN ('BA','CE','PE','MA','PB','PI','RN','AL','SE') THEN 'Northeast'
  WHEN customer_state IN ('DF','GO','MT','MS') THEN 'Central-West'
  WHEN customer_state IN ('AM','PA','AC','RO','RR','AP','TO') THEN 'North'
  ELSE 'Unknown' END AS customer_region, customer_city, left(lpad(CAST(zip AS VARCHAR), 5, '0'), 5) AS customer_zip_code_prefix,
  first_purchased_at, last_purchased_at, completed_order_count, completed_order_count >= 2 AS is_repeat_buyer FROM a
