WITH po AS (SELECT c.customer_unique_id AS person, ((o.order_purchase_timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'America/Sao_Paulo') AS local_at, o.order_status IN ('delivered','shipped','processing','invoiced','approved') AS done FROM mkt_orders o JOIN mkt_customers c ON o.customer_id = c.customer_id),
pm AS (SELECT DISTINCT person, strftime(local_at, '%Y-%m') AS month FROM po),
fd AS (SELECT person, MIN(local_at) FILTER (WHERE done) AS first_done FROM po GROUP BY 1)
SELECT pm.month, COUNT(*) AS ordering, COUNT(*) FILTER (WHERE fd.first_done < CAST(pm.month || '-01' AS TIMESTAMP)) AS returning
FROM pm JOIN fd ON pm.person = fd.person GROUP BY 1
