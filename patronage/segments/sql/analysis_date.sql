-- The day after the latest purchase of any status.
SELECT max(order_purchase_timestamp)::DATE + 1 AS analysis_date FROM clean_orders
