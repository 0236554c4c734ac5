SELECT (CAST(year(((o.order_purchase_timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'America/Sao_Paulo')) AS VARCHAR) || '-Q' || CAST(quarter(((o.order_purchase_timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'America/Sao_Paulo')) AS VARCHAR)) AS quarter, CAST(COUNT(*) FILTER (WHERE o.order_id IN (SELECT order_id FROM mkt_reviews)) AS DOUBLE) / COUNT(*) AS review_coverage
  FROM mkt_orders o WHERE o.order_status IN ('delivered','shipped','processing','invoiced','approved') AND ((o.order_purchase_timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'America/Sao_Paulo') >= TIMESTAMP '2017-01-01' AND ((o.order_purchase_timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'America/Sao_Paulo') < TIMESTAMP '2018-01-01' GROUP BY 1
