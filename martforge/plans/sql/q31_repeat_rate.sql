SELECT CAST(COUNT(*) FILTER (WHERE n >= 2) AS DOUBLE) / NULLIF(COUNT(*), 0) AS repeat_rate FROM (
  SELECT c.customer_unique_id, COUNT(DISTINCT CASE WHEN o.order_status IN ('delivered','shipped','processing','invoiced','approved') THEN c.customer_id END) AS n FROM mkt_customers c LEFT JOIN mkt_orders o ON o.customer_id = c.customer_id GROUP BY 1)
