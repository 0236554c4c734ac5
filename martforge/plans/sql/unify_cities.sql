WITH people AS (SELECT c.customer_unique_id, arg_max_null(customer_state, (ts IS NOT NULL, ts, customer_id)) AS state,
  arg_max_null(customer_city, (ts IS NOT NULL, ts, customer_id)) AS spelling
  FROM (SELECT c.*, o.order_purchase_timestamp AS ts FROM mkt_customers c LEFT JOIN mkt_orders o USING (customer_id)) c GROUP BY 1),
r AS (SELECT customer_state AS state, customer_city AS spelling, 1 AS n, 0 AS c, 0 AS s FROM mkt_customers
  UNION ALL SELECT state, spelling, 0, 1, 0 FROM people
  UNION ALL SELECT seller_state, seller_city, 1, 0, 1 FROM mkt_sellers),
k AS (SELECT upper(trim(state)) AS state, spelling, regexp_replace(spelling, '^\s+|\s+$', '', 'g') AS name, n, c, s,
  regexp_replace(regexp_replace(lower(strip_accents(spelling)), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS city_key FROM r),
names AS (SELECT state, city_key, name, row_number() OVER (PARTITION BY state, city_key ORDER BY SUM(n) DESC, name) AS place FROM k GROUP BY 1, 2, 3)
SELECT k.state, k.city_key, any_value(m.name) AS city, list_sort(list(DISTINCT k.spelling)) AS spellings,
  CAST(SUM(c) AS BIGINT) AS customers, CAST(SUM(s) AS BIGINT) AS sellers
  FROM k JOIN names m ON m.place = 1 AND m.state IS NOT DISTINCT FROM k.state AND m.city_key = k.city_key GROUP BY 1, 2
