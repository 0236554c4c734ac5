SELECT payment_installments, records, CAST(records AS DOUBLE) / SUM(records) OVER () AS share,
  SUM(CAST(payment_installments AS DOUBLE) * records) OVER () / SUM(records) OVER () AS mean_installments FROM (
  SELECT p.payment_installments, COUNT(*) AS records FROM mkt_payments p JOIN mkt_orders o ON p.order_id = o.order_id WHERE o.order_status IN ('delivered','shipped','processing','invoiced','approved') AND p.payment_type = 'credit_card' GROUP BY 1)
