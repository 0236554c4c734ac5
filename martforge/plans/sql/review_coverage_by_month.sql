SELECT strftime(((o.order_purchase_timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'America/Sao_Paulo'), '%Y-%m') AS month, COUNT(*) AS completed_orders, COUNT(*) FILTER (WHERE o.order_id IN (SELECT order_id FROM mkt_reviews)) AS reviewed_orders,
  CAST(COUNT(*) FILTER (WHERE o.order_id IN (SELECT order_id FROM mkt_reviews)) AS DOUBLE) / COUNT(*) AS review_coverage FROM mkt_orders o WHERE o.order_status IN ('delivered','shipped','processing','invoiced','approved') GROUP BY 1
