-- The sets of categories that are often delivered in one order, grown one category at a time.
WITH RECURSIVE items AS (
    SELECT order_id, product_category_name AS category, count(DISTINCT order_id) OVER () AS total
    FROM order_categories
    WHERE category <> 'unknown' AND order_id IN (SELECT order_id FROM raw_orders WHERE order_status = 'delivered')
), contained AS (
    SELECT order_id, [category] AS members, total
    FROM items
    QUALIFY count(*) OVER (PARTITION BY category) >= greatest(5, 0.001 * total)
    UNION ALL
    SELECT order_id, list_append(members, category), items.total
    FROM contained JOIN items USING (order_id)
    WHERE category > members[-1]
    QUALIFY count(*) OVER (PARTITION BY members, category) >= greatest(5, 0.001 * items.total)
)
SELECT array_to_string(members, '|') AS categories, len(members) AS set_size, count(*) AS baskets,
       count(*) / total AS support
FROM contained
GROUP BY members, total
