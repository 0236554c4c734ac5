WITH it AS (SELECT order_id, SUM(price + freight_value) AS items_total FROM mkt_order_items GROUP BY 1),
pt AS (SELECT order_id, SUM(payment_value) AS payments_total FROM mkt_payments GROUP BY 1),
j AS (SELECT COALESCE(it.order_id, pt.order_id) AS order_id, items_total, payments_total FROM it FULL OUTER JOIN pt ON it.order_id = pt.order_id),
r AS (SELECT order_id, CASE WHEN items_total IS NOT NULL AND payments_total IS NOT NULL THEN payments_total - items_total END AS difference,
  CASE WHEN payments_total IS NULL THEN 'no_payments' WHEN items_total IS NULL THEN 'no_items' ELSE 'mismatch' END AS issue
  FROM j WHERE payments_total IS NULL OR items_total IS NULL OR abs(payments_total - items_total) > 0)
SELECT strftime(((o.order_purchase_timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'America/Sao_Paulo'), '%Y-%m') AS month, r.issue,
  COUNT(*) AS orders, SUM(r.difference) AS difference
FROM r LEFT JOIN mkt_orders o ON r.order_id = o.order_id GROUP BY 1, 2
