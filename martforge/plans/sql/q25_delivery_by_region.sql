SELECT CASE WHEN c.customer_id IS NULL THEN NULL ELSE CASE WHEN c.customer_state IN ('SP','RJ','MG','ES') THEN 'Southeast'
  WHEN c.customer_state IN ('PR','SC','RS') THEN 'South'
  WHEN c.customer_state IN ('BA','CE','PE','MA','PB','PI','RN','AL','SE') THEN 'Northeast'
  WHEN c.customer_state IN ('DF','GO','MT','MS') THEN 'Central-West'
  WHEN c.customer_state IN ('AM','PA','AC','RO','RR','AP','TO') THEN 'North'
  ELSE 'Unknown' END END AS region, AVG(date_diff('day', CAST(o.order_purchase_timestamp AS DATE), CAST(o.order_delivered_customer_date AS DATE))) AS avg_days FROM mkt_orders o LEFT JOIN mkt_customers c ON o.customer_id = c.customer_id WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL GROUP BY 1
