-- Raw order lines with their value in cents.
SELECT *, (100 * (try_cast(price::VARCHAR AS DECIMAL(34, 2)) + try_cast(freight_value::VARCHAR AS DECIMAL(34, 2))))::HUGEINT AS cents
FROM raw_order_items
