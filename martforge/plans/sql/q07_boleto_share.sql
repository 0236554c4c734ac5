SELECT CAST(COUNT(*) FILTER (WHERE b) AS DOUBLE) / NULLIF(COUNT(*), 0) AS boleto_share FROM (
  SELECT p.order_id, bool_or(p.payment_type = 'boleto') AS b FROM mkt_payments p JOIN mkt_orders o ON p.order_id = o.order_id WHERE o.order_status IN ('delivered','shipped','processing','invoiced','approved') AND ((o.order_purchase_timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'America/Sao_Paulo') >= TIMESTAMP '2017-01-01' AND ((o.order_purchase_timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'America/Sao_Paulo') < TIMESTAMP '2018-01-01' GROUP BY 1)
