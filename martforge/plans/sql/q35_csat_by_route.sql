SELECT (CAST(year(((o.order_purchase_timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'America/Sao_Paulo')) AS VARCHAR) || '-Q' || CAST(quarter(((o.order_purchase_timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'America/Sao_Paulo')) AS VARCHAR)) AS quarter, rt.is_intra_state, CAST(COUNT(*) FILTER (WHERE r.review_score >= 4) AS DOUBLE) / COUNT(*) AS csat
  FROM (SELECT review_id, order_id, review_score, review_creation_date, review_answer_timestamp FROM (
  SELECT *, row_number() OVER (PARTITION BY review_id, order_id
    ORDER BY review_creation_date ASC NULLS LAST, review_answer_timestamp ASC NULLS LAST, review_score ASC) AS rn
  FROM mkt_reviews) WHERE rn = 1) r JOIN mkt_orders o ON r.order_id = o.order_id JOIN (SELECT DISTINCT i.order_id, c.customer_state = s.seller_state AS is_intra_state
  FROM mkt_order_items i JOIN mkt_orders o2 ON i.order_id = o2.order_id LEFT JOIN mkt_customers c ON o2.customer_id = c.customer_id
  LEFT JOIN mkt_sellers s ON i.seller_id = s.seller_id) rt ON r.order_id = rt.order_id GROUP BY 1, 2
