SELECT * FROM (SELECT b.category, COUNT(*) AS reviews, CAST(COUNT(*) FILTER (WHERE r.review_score <= 2) AS DOUBLE) / COUNT(*) AS dissatisfaction_rate
  FROM (SELECT review_id, order_id, review_score, review_creation_date, review_answer_timestamp FROM (
  SELECT *, row_number() OVER (PARTITION BY review_id, order_id
    ORDER BY review_creation_date ASC NULLS LAST, review_answer_timestamp ASC NULLS LAST, review_score ASC) AS rn
  FROM mkt_reviews) WHERE rn = 1) r JOIN (SELECT DISTINCT i.order_id, COALESCE(pc.category, 'uncategorized') AS category FROM mkt_order_items i LEFT JOIN (SELECT p.product_id, COALESCE(t.product_category_name_english, 'uncategorized') AS category
  FROM mkt_products p LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name) pc ON i.product_id = pc.product_id) b ON r.order_id = b.order_id GROUP BY 1) WHERE reviews >= 50 AND dissatisfaction_rate > 0.15
