WITH s AS (SELECT i.seller_id, SUM(i.price) AS gmv FROM mkt_order_items i JOIN mkt_orders o ON i.order_id = o.order_id WHERE o.order_status IN ('delivered','shipped','processing','invoiced','approved') GROUP BY 1),
r AS (SELECT gmv, row_number() OVER (ORDER BY gmv DESC, seller_id ASC) AS rk FROM s), k AS (SELECT COUNT(*) // 10 AS k FROM s)
SELECT k.k AS top_sellers, CASE WHEN (SELECT SUM(gmv) FROM s) = 0 THEN NULL
  ELSE CAST(COALESCE((SELECT SUM(gmv) FROM r WHERE rk <= k.k), 0) AS DOUBLE) / CAST((SELECT SUM(gmv) FROM s) AS DOUBLE) END AS share FROM k
