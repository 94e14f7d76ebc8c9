-- Order lines priced more than tenfold above or below their product's median.
SELECT order_id, order_item_id, product_id, cents / 100 AS price, middle / 100 AS median_price, product_lines,
       if(cents > middle, 'high', 'low') AS direction
FROM (SELECT *, median(cents) OVER product AS middle, count(*) OVER product AS product_lines
      FROM (SELECT *, (100 * try_cast(price::VARCHAR AS DECIMAL(34, 2)))::HUGEINT AS cents FROM raw_order_items)
      WHERE cents > 0 AND product_id IS NOT NULL
      WINDOW product AS (PARTITION BY product_id))
WHERE cents > 10 * middle OR 10 * cents < middle
