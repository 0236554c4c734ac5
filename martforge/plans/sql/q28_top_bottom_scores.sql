WITH g AS (SELECT COALESCE(pc.category, 'uncategorized') AS category, SUM(i.price) AS gmv FROM mkt_order_items i JOIN mkt_orders o ON i.order_id = o.order_id LEFT JOIN (SELECT p.product_id, COALESCE(t.product_category_name_english, 'uncategorized') AS category
  FROM mkt_products p LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name) pc ON i.product_id = pc.product_id WHERE o.order_status IN ('delivered','shipped','processing','invoiced','approved') GROUP BY 1),
rk AS (SELECT *, row_number() OVER (ORDER BY gmv DESC, category ASC) AS t, row_number() OVER (ORDER BY gmv ASC, category ASC) AS b FROM g),
sc AS (SELECT b.category, AVG(CAST(r.review_score AS DOUBLE)) AS avg_score FROM (SELECT review_id, order_id, review_score, review_creation_date, review_answer_timestamp FROM (
  SELECT *, row_number() OVER (PARTITION BY review_id, order_id
    ORDER BY review_creation_date ASC NULLS LAST, review_answer_timestamp ASC NULLS LAST, review_score ASC) AS rn
  FROM mkt_reviews) WHERE rn = 1) r JOIN (SELECT DISTINCT i.order_id, COALESCE(pc.category, 'uncategorized') AS category FROM mkt_order_items i LEFT JOIN (SELECT p.product_id, COALESCE(t.product_category_name_english, 'uncategorized') AS category
  FROM mkt_products p LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name) pc ON i.product_id = pc.product_id) b ON r.order_id = b.order_id GROUP BY 1),
sides AS (SELECT 'top' AS side, category, gmv FROM rk WHERE t <= 5 UNION ALL SELECT 'bottom', category, gmv FROM rk WHERE b <= 5)
SELECT sides.side, sides.category, sides.gmv, sc.avg_score FROM sides LEFT JOIN sc ON sides.category = sc.category
