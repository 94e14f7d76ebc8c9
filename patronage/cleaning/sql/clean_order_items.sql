-- Order lines with the shipping deadline parsed and NaN amounts made null.
SELECT order_id, order_item_id, product_id, seller_id,
       CASE WHEN shipping_limit_date >= '0001' THEN try_cast(regexp_extract(
           shipping_limit_date, '^\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?$') AS TIMESTAMP)
       END AS shipping_limit_date,
       if(isnan(price), NULL, price) AS price,
       if(isnan(freight_value), NULL, freight_value) AS freight_value
FROM raw_order_items
