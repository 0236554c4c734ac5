WITH f AS (SELECT strftime(MIN(((o.order_purchase_timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'America/Sao_Paulo')), '%Y-%m') AS month FROM mkt_orders o JOIN mkt_customers c ON o.customer_id = c.customer_id GROUP BY c.customer_unique_id),
sp AS (SELECT '2017-' || lpad(CAST(m AS VARCHAR), 2, '0') AS month FROM range(1, 13) t(m))
SELECT sp.month, COUNT(f.month) AS new_customers FROM sp LEFT JOIN f ON sp.month = f.month GROUP BY 1
