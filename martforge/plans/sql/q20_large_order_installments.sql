SELECT AVG(CAST(p.payment_installments AS DOUBLE)) AS avg_installments FROM mkt_payments p
  WHERE p.payment_type = 'credit_card' AND p.order_id IN (SELECT i.order_id FROM mkt_order_items i JOIN mkt_orders o ON i.order_id = o.order_id WHERE o.order_status IN ('delivered','shipped','processing','invoiced','approved') GROUP BY 1 HAVING SUM(i.price) > 500)
