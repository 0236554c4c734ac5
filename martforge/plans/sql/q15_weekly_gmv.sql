WITH w AS (SELECT CAST(date_trunc('week', ((o.order_purchase_timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'America/Sao_Paulo')) AS DATE) AS week, SUM(i.price) AS gmv FROM mkt_order_items i JOIN mkt_orders o ON i.order_id = o.order_id WHERE o.order_status IN ('delivered','shipped','processing','invoiced','approved') GROUP BY 1),
sp AS (SELECT CAST(d AS DATE) AS week FROM range(DATE '2017-12-25', DATE '2018-02-05', INTERVAL 7 DAY) t(d)),
f AS (SELECT sp.week, COALESCE(w.gmv, 0) AS gmv FROM sp LEFT JOIN w ON sp.week = w.week)
SELECT week, gmv, growth FROM (SELECT week, gmv, CAST(gmv - lag(gmv) OVER (ORDER BY week) AS DOUBLE) / NULLIF(CAST(lag(gmv) OVER (ORDER BY week) AS DOUBLE), 0) AS growth FROM f)
WHERE week >= DATE '2018-01-01'
