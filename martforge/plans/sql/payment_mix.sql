SELECT p.payment_type, COUNT(*) AS records, SUM(p.payment_value) AS value, CAST(COUNT(*) AS DOUBLE) / SUM(COUNT(*)) OVER () AS share FROM mkt_payments p JOIN mkt_orders o ON p.order_id = o.order_id WHERE o.order_status IN ('delivered','shipped','processing','invoiced','approved') GROUP BY 1
