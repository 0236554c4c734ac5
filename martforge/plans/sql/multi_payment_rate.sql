SELECT COUNT(*) AS orders, COUNT(*) FILTER (WHERE n >= 2) AS multi_record_orders, COUNT(*) FILTER (WHERE nt >= 2) AS multi_type_orders,
  CAST(COUNT(*) FILTER (WHERE n >= 2) AS DOUBLE) / NULLIF(COUNT(*), 0) AS multi_record_rate,
  CAST(COUNT(*) FILTER (WHERE nt >= 2) AS DOUBLE) / NULLIF(COUNT(*), 0) AS multi_type_rate
  FROM (SELECT p.order_id, COUNT(*) AS n, COUNT(DISTINCT p.payment_type) AS nt FROM mkt_payments p JOIN mkt_orders o ON p.order_id = o.order_id WHERE o.order_status IN ('delivered','shipped','processing','invoiced','approved') GROUP BY 1)
