-- Revenue, orders and their shares for every segment and category.
WITH sums AS (
    SELECT rfm_segment, product_category_name, sum(cents) AS spent, count(DISTINCT order_id) AS placed
    FROM segmented_lines JOIN clean_products USING (product_id)
    GROUP BY ALL
)
SELECT rfm_segment, product_category_name,
       spent / 100 AS total_revenue,
       round(10000 * spent / nullif(sum(spent) OVER segment, 0)) / 100 AS pct_of_segment_revenue,
       placed AS total_orders,
       round(10000 * placed / sum(placed) OVER segment) / 100 AS pct_of_segment_orders
FROM sums
WINDOW segment AS (PARTITION BY rfm_segment)
