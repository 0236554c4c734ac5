SELECT strftime(((o.order_purchase_timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'America/Sao_Paulo'), '%Y-%m') AS month, COUNT(DISTINCT c.customer_unique_id) AS unique_customers, COUNT(*) AS orders FROM mkt_orders o JOIN mkt_customers c ON o.customer_id = c.customer_id GROUP BY 1
