SELECT review_score, CASE review_score WHEN 1 THEN 'Terrible' WHEN 2 THEN 'Poor' WHEN 3 THEN 'Neutral' WHEN 4 THEN 'Good' WHEN 5 THEN 'Excellent' END AS label,
  COUNT(*) AS reviews, CAST(COUNT(*) AS DOUBLE) / SUM(COUNT(*)) OVER () AS share FROM (SELECT review_id, order_id, review_score, review_creation_date, review_answer_timestamp FROM (
  SELECT *, row_number() OVER (PARTITION BY review_id, order_id
    ORDER BY review_creation_date ASC NULLS LAST, review_answer_timestamp ASC NULLS LAST, review_score ASC) AS rn
  FROM mkt_reviews) WHERE rn = 1) GROUP BY 1
