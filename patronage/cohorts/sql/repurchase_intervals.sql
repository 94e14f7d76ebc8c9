-- How many of a category's buyers buy it again on a later day, and how soon.
WITH days AS (
    SELECT DISTINCT product_category_name, customer_unique_id, purchased_at::DATE AS purchase_day
    FROM delivered_lines JOIN clean_products USING (product_id)
    WHERE customer_unique_id IS NOT NULL AND purchased_at IS NOT NULL
)
SELECT product_category_name, count(DISTINCT customer_unique_id) AS buyers,
       count(DISTINCT customer_unique_id) FILTER (pause IS NOT NULL) AS repeat_buyers,
       count(pause) AS repurchases, median(pause) AS median_gap_days
FROM (SELECT *, purchase_day - lag(purchase_day) OVER (
                    PARTITION BY product_category_name, customer_unique_id ORDER BY purchase_day) AS pause
      FROM days)
GROUP BY ALL
