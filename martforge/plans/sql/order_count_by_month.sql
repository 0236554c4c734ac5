SELECT strftime(((o.order_purchase_timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'America/Sao_Paulo'), '%Y-%m') AS month, COUNT(DISTINCT o.order_id) AS order_count FROM mkt_orders o WHERE o.order_status IN ('delivered','shipped','processing','invoiced','approved') GROUP BY 1
