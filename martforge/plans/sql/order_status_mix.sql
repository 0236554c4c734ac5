SELECT order_status, COUNT(*) AS orders, CAST(COUNT(*) AS DOUBLE) / SUM(COUNT(*)) OVER () AS share FROM mkt_orders GROUP BY 1
