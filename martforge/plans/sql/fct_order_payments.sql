SELECT md5(p.order_id || '-' || CAST(p.payment_sequential AS VARCHAR)) AS order_payment_pk, p.order_id, p.payment_sequential, p.payment_type, p.payment_installments, p.payment_value,
  o.order_purchase_timestamp AS purchased_at, o.order_status IN ('delivered','shipped','processing','invoiced','approved') AS is_completed FROM mkt_payments p LEFT JOIN mkt_orders o ON p.order_id = o.order_id
