SELECT CAST(COUNT(*) FILTER (WHERE n >= 2) AS DOUBLE) / NULLIF(COUNT(*), 0) AS share FROM (SELECT i.order_id, COUNT(*) AS n FROM mkt_order_items i JOIN mkt_orders o ON i.order_id = o.order_id WHERE o.order_status IN ('delivered','shipped','processing','invoiced','approved') GROUP BY 1)
