-- The value of new orders by the campaigns that reached their buyers in the 30 days before.
WITH placed AS (
  SELECT order_id, customer_id, changed_at FROM order_changes
  WHERE change_type = 'upsert' AND order_status = 'created'
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at, change_id) = 1),
worth AS (
  SELECT order_id,
         sum(try_cast(price::VARCHAR AS DECIMAL(34, 2)) + try_cast(freight_value::VARCHAR AS DECIMAL(34, 2))) AS amount
  FROM order_items_upsert GROUP BY order_id),
touches AS (
  SELECT DISTINCT order_id, campaign, contacted_at, contact_id
  FROM placed JOIN raw_customers USING (customer_id) JOIN campaign_contacts USING (customer_unique_id)
  WHERE campaign_group = 'contact' AND contacted_at <= changed_at AND changed_at < contacted_at + INTERVAL 30 DAY),
ranked AS (
  SELECT order_id, campaign, changed_at::DATE AS purchase_date, coalesce(amount, 0) AS amount,
         row_number() OVER (PARTITION BY order_id ORDER BY contacted_at, contact_id) AS place,
         count(*) OVER (PARTITION BY order_id) AS places
  FROM placed LEFT JOIN worth USING (order_id) LEFT JOIN touches USING (order_id))
SELECT campaign, purchase_date, count(DISTINCT order_id) AS touched_orders,
       sum(if(place = 1, amount, 0))::DOUBLE AS first_touch_revenue,
       sum(if(place = places, amount, 0))::DOUBLE AS last_touch_revenue,
       fsum(amount::DOUBLE / places) AS shared_revenue
FROM ranked
GROUP BY ALL
