WITH m AS (SELECT strftime(((o.order_purchase_timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'America/Sao_Paulo'), '%Y-%m') AS month, SUM(i.price) AS gmv FROM mkt_order_items i JOIN mkt_orders o ON i.order_id = o.order_id WHERE o.order_status IN ('delivered','shipped','processing','invoiced','approved') GROUP BY 1),
sp AS (SELECT '2017-' || lpad(CAST(x AS VARCHAR), 2, '0') AS month FROM range(1, 13) t(x)),
f AS (SELECT sp.month, COALESCE(m.gmv, 0) AS gmv FROM sp LEFT JOIN m ON sp.month = m.month)
SELECT month, gmv, CAST(gmv - lag(gmv) OVER (ORDER BY month) AS DOUBLE) / NULLIF(CAST(lag(gmv) OVER (ORDER BY month) AS DOUBLE), 0) AS growth FROM f
