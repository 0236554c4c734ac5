SELECT month, completed, canceled, CAST(canceled AS DOUBLE) / (completed + canceled) AS cancellation_rate FROM (
  SELECT strftime(((o.order_purchase_timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'America/Sao_Paulo'), '%Y-%m') AS month, COUNT(*) FILTER (WHERE o.order_status IN ('delivered','shipped','processing','invoiced','approved')) AS completed, COUNT(*) FILTER (WHERE o.order_status = 'canceled') AS canceled
  FROM mkt_orders o WHERE o.order_status IN ('delivered','shipped','processing','invoiced','approved') OR o.order_status = 'canceled' GROUP BY 1)
