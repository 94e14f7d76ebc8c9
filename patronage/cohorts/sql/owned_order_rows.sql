-- Order rows of every status, with each known person who owns their account.
SELECT customer_unique_id, order_id, order_purchase_timestamp AS purchased_at
FROM clean_orders JOIN raw_customers USING (customer_id)
WHERE customer_unique_id IS NOT NULL
