SELECT strftime(((o.order_purchase_timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'America/Sao_Paulo'), '%Y-%m') AS month, SUM(i.price) AS gmv, COUNT(DISTINCT i.order_id) AS orders, CAST(SUM(i.price) AS DOUBLE) / COUNT(DISTINCT i.order_id) AS aov FROM mkt_order_items i JOIN mkt_orders o ON i.order_id = o.order_id WHERE o.order_status IN ('delivered','shipped','processing','invoiced','approved') GROUP BY 1
