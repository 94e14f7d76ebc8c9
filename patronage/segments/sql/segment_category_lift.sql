-- Each category's share of a segment's revenue against its share of all revenue.
SELECT *, segment_share / nullif(overall_share, 0) AS lift
FROM (SELECT rfm_segment, product_category_name,
             count(DISTINCT customer_unique_id) AS buyers, sum(cents) / 100 AS revenue,
             sum(cents) / nullif(sum(sum(cents)) OVER (PARTITION BY rfm_segment), 0) AS segment_share,
             sum(sum(cents)) OVER (PARTITION BY product_category_name)
                 / nullif(sum(sum(cents)) OVER (), 0) AS overall_share
      FROM segmented_lines JOIN clean_products USING (product_id)
      WHERE cents IS NOT NULL
      GROUP BY rfm_segment, product_category_name)
