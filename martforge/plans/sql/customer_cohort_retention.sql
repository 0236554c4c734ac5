WITH a AS (SELECT DISTINCT c.customer_unique_id AS person, strftime(((o.order_purchase_timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'America/Sao_Paulo'), '%Y-%m') AS month
  FROM mkt_orders o JOIN mkt_customers c ON o.customer_id = c.customer_id),
f AS (SELECT person, MIN(month) AS cohort FROM a GROUP BY 1),
k AS (SELECT f.cohort, CAST(date_diff('month', CAST(f.cohort || '-01' AS DATE), CAST(a.month || '-01' AS DATE)) AS INTEGER) AS months_since_first, COUNT(*) AS people
  FROM a JOIN f ON a.person = f.person GROUP BY 1, 2)
SELECT k.cohort, k.months_since_first, k.people, CAST(k.people AS DOUBLE) / z.people AS retention
FROM k JOIN (SELECT cohort, people FROM k WHERE months_since_first = 0) z ON k.cohort = z.cohort
