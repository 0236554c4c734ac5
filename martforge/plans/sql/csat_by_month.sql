SELECT strftime(((o.order_purchase_timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'America/Sao_Paulo'), '%Y-%m') AS month, COUNT(*) AS reviews, COUNT(*) FILTER (WHERE r.review_score >= 4) AS positive, CAST(COUNT(*) FILTER (WHERE r.review_score >= 4) AS DOUBLE) / COUNT(*) AS csat FROM (SELECT review_id, order_id, review_score, review_creation_date, review_answer_timestamp FROM (
  SELECT *, row_number() OVER (PARTITION BY review_id, order_id
    ORDER BY review_creation_date ASC NULLS LAST, review_answer_timestamp ASC NULLS LAST, review_score ASC) AS rn
  FROM mkt_reviews) WHERE rn = 1) r JOIN mkt_orders o ON r.order_id = o.order_id GROUP BY 1
