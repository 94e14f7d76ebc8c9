-- Revenue, orders and buyers by month, state and category, with all subtotals.
SELECT grouping(purchase_month, state, product_category_name) AS rolled_up,
       purchase_month, state, product_category_name,
       count(*) AS line_rows, count(DISTINCT order_id) AS total_orders,
       count(DISTINCT customer_unique_id) AS buyers, coalesce(sum(cents), 0) / 100 AS revenue
FROM (SELECT *, date_trunc('month', purchased_at)::DATE AS purchase_month, customer_state AS state
      FROM delivered_lines)
JOIN clean_products USING (product_id)
GROUP BY CUBE (purchase_month, state, product_category_name)
HAVING count(*) > 0
