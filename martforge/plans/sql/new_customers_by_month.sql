SELECT strftime(first_local, '%Y-%m') AS month, COUNT(*) AS new_customers FROM (
  SELECT c.customer_unique_id, MIN(((o.order_purchase_timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'America/Sao_Paulo')) AS first_local FROM mkt_orders o JOIN mkt_customers c ON o.customer_id = c.customer_id GROUP BY 1) GROUP BY 1
