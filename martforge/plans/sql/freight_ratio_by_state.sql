SELECT c.customer_state, SUM(i.freight_value) AS freight, SUM(i.price) AS gmv,
  CAST(SUM(i.freight_value) AS DOUBLE) / NULLIF(CAST(SUM(i.price) AS DOUBLE), 0) AS freight_ratio
  FROM mkt_order_items i JOIN mkt_orders o ON i.order_id = o.order_id LEFT JOIN mkt_customers c ON o.customer_id = c.customer_id WHERE o.order_status IN ('delivered','shipped','processing','invoiced','approved') GROUP BY 1
