SELECT strftime(((o.order_purchase_timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'America/Sao_Paulo'), '%Y-%m') AS month, COUNT(DISTINCT i.seller_id) AS active_sellers FROM mkt_order_items i JOIN mkt_orders o ON i.order_id = o.order_id WHERE o.order_status IN ('delivered','shipped','processing','invoiced','approved') GROUP BY 1
