WITH m AS (SELECT strftime(((o.order_purchase_timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'America/Sao_Paulo'), '%Y-%m') AS month, SUM(i.price) AS gmv FROM mkt_order_items i JOIN mkt_orders o ON i.order_id = o.order_id WHERE o.order_status IN ('delivered','shipped','processing','invoiced','approved') GROUP BY 1),
sp AS (SELECT strftime(d, '%Y-%m') AS month FROM range((SELECT CAST(MIN(month) || '-01' AS DATE) FROM m), (SELECT CAST(MAX(month) || '-01' AS DATE) FROM m) + INTERVAL 1 MONTH, INTERVAL 1 MONTH) t(d)),
f AS (SELECT sp.month, COALESCE(m.gmv, 0) AS gmv FROM sp LEFT JOIN m ON sp.month = m.month)
SELECT month, gmv, prior_gmv, CAST(gmv - prior_gmv AS DOUBLE) / NULLIF(CAST(prior_gmv AS DOUBLE), 0) AS growth FROM (
  SELECT month, gmv, lag(gmv, 12) OVER (ORDER BY month) AS prior_gmv FROM f)
