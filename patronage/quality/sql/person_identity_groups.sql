-- Person ids merged into groups by the accounts that they have shared.
WITH RECURSIVE owners AS (
    SELECT customer_id, customer_unique_id FROM raw_customers WHERE customer_unique_id IS NOT NULL
    UNION
    SELECT customer_id, customer_unique_id FROM account_changes WHERE customer_unique_id IS NOT NULL
), reachable AS (
    SELECT customer_unique_id, customer_unique_id AS other FROM owners
    UNION
    SELECT r.customer_unique_id, b.customer_unique_id
    FROM reachable r
    JOIN owners a ON a.customer_unique_id = r.other
    JOIN owners b ON b.customer_id = a.customer_id
), members AS (
    SELECT customer_unique_id, min(other) AS group_id FROM reachable GROUP BY ALL
), sizes AS (
    SELECT group_id, count(DISTINCT customer_unique_id) AS group_people,
           count(DISTINCT customer_id) AS group_accounts, count(DISTINCT order_id) AS group_orders
    FROM members JOIN owners USING (customer_unique_id) LEFT JOIN raw_orders USING (customer_id)
    GROUP BY ALL
)
SELECT * FROM members JOIN sizes USING (group_id)
