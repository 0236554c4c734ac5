SELECT COUNT(DISTINCT c.customer_unique_id) AS unique_customers FROM mkt_orders o JOIN mkt_customers c ON o.customer_id = c.customer_id WHERE ((o.order_purchase_timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'America/Sao_Paulo') >= TIMESTAMP '2018-01-01' AND ((o.order_purchase_timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'America/Sao_Paulo') < TIMESTAMP '2019-01-01'
