SELECT delivery_status, COUNT(*) AS reviews, CAST(COUNT(*) FILTER (WHERE review_score >= 4) AS DOUBLE) / COUNT(*) AS csat,
  CAST(COUNT(*) FILTER (WHERE review_score <= 2) AS DOUBLE) / COUNT(*) AS dissatisfaction_rate FROM (
  SELECT r.review_score, CASE WHEN o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL AND o.order_estimated_delivery_date IS NOT NULL
    THEN CASE WHEN o.order_delivered_customer_date <= o.order_estimated_delivery_date THEN 'on_time' ELSE 'late' END ELSE 'unassessed' END AS delivery_status
  FROM (SELECT review_id, order_id, review_score, review_creation_date, review_answer_timestamp FROM (
  SELECT *, row_number() OVER (PARTITION BY review_id, order_id
    ORDER BY review_creation_date ASC NULLS LAST, review_answer_timestamp ASC NULLS LAST, review_score ASC) AS rn
  FROM mkt_reviews) WHERE rn = 1) r LEFT JOIN mkt_orders o ON r.order_id = o.order_id) GROUP BY 1
