WITH s AS (SELECT i.seller_id, SUM(i.price) AS gmv FROM mkt_order_items i JOIN mkt_orders o ON i.order_id = o.order_id WHERE o.order_status IN ('delivered','shipped','processing','invoiced','approved') GROUP BY 1),
r AS (SELECT gmv, row_number() OVER (ORDER BY gmv DESC, seller_id ASC) AS rk, COUNT(*) OVER () AS n FROM s),
f AS (SELECT * FROM (VALUES (0.1, 1, 10), (0.2, 2, 10)) t(top_fraction, num, den))
SELECT f.top_fraction, CAST((SELECT COUNT(*) FROM s) * f.num // f.den AS BIGINT) AS top_sellers,
  COALESCE((SELECT SUM(gmv) FROM r WHERE rk <= r.n * f.num // f.den), 0) AS top_gmv,
  CAST(COALESCE((SELECT SUM(gmv) FROM r WHERE rk <= r.n * f.num // f.den), 0) AS DOUBLE) / NULLIF(CAST((SELECT SUM(gmv) FROM s) AS DOUBLE), 0) AS share
FROM f
