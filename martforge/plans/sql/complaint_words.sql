WITH kept AS (SELECT review_id, order_id, review_score AS score FROM mkt_reviews QUALIFY row_number() OVER (PARTITION BY review_id, order_id
  ORDER BY review_creation_date NULLS LAST, review_answer_timestamp NULLS LAST, review_score) = 1),
texts AS (SELECT review_id, order_id, review_comment_title AS x FROM mkt_reviews UNION ALL SELECT review_id, order_id, review_comment_message FROM mkt_reviews),
w AS (SELECT DISTINCT review_id, order_id, unnest(regexp_extract_all(lower(strip_accents(x)), '\p{L}+')) AS word FROM texts),
u AS (SELECT w.*, score <= 2 AS bad FROM w JOIN kept USING (review_id, order_id) WHERE score != 3),
t AS (SELECT COUNT(DISTINCT (review_id, order_id)) FILTER (bad) AS d, COUNT(DISTINCT (review_id, order_id)) FILTER (NOT bad) AS s FROM u),
c AS (SELECT word, COUNT(*) FILTER (bad) AS dissatisfied, COUNT(*) FILTER (NOT bad) AS satisfied FROM u GROUP BY 1)
SELECT word, dissatisfied, satisfied,
  ((dissatisfied + 0.5) / (t.d - dissatisfied + 0.5)) / ((satisfied + 0.5) / (t.s - satisfied + 0.5)) AS odds_ratio FROM c, t
