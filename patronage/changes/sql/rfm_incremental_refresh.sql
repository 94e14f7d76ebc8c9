-- Segments computed afresh from the merged orders and lines, beside each person's label in the export.
WITH measures AS (
    SELECT customer_unique_id,
           (SELECT max(order_purchase_timestamp)::DATE + 1 FROM orders_upsert)
               - max(order_purchase_timestamp)::DATE AS recency_days,
           count(DISTINCT order_id) AS frequency,
           sum(try_cast(price::VARCHAR AS DECIMAL(18, 2))
               + try_cast(freight_value::VARCHAR AS DECIMAL(18, 2)))::DOUBLE AS monetary
    FROM orders_upsert JOIN order_items_upsert USING (order_id) JOIN raw_customers USING (customer_id)
    WHERE order_status = 'delivered'
    GROUP BY customer_unique_id
), refreshed AS (
    SELECT *
    FROM (SELECT *,
                 ntile(4) OVER (ORDER BY recency_days, customer_unique_id) AS r_score,
                 ntile(4) OVER (ORDER BY frequency, customer_unique_id) AS f_score,
                 ntile(4) OVER (ORDER BY monetary, customer_unique_id) AS m_score
          FROM measures)
    JOIN segment_names USING (r_score, f_score)
)
SELECT coalesce(r.customer_unique_id, e.customer_unique_id) AS customer_unique_id,
       r.* EXCLUDE (customer_unique_id), e.rfm_segment AS previous_segment
FROM refreshed r FULL JOIN rfm_segments e ON r.customer_unique_id IS NOT DISTINCT FROM e.customer_unique_id
