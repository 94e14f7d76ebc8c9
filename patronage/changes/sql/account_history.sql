-- Every version of each account's owner and address, with the time span in which it held.
WITH edits AS (
    (SELECT DISTINCT ON (customer_id) *, NULL::TIMESTAMP AS valid_from
     FROM raw_customers
     ORDER BY customer_unique_id, customer_zip_code_prefix, customer_city, customer_state)
    UNION ALL
    (SELECT DISTINCT ON (customer_id, changed_at) COLUMNS('^customer'), changed_at
     FROM account_changes
     ORDER BY change_id DESC)
), versions AS (
    SELECT *, [customer_unique_id, customer_zip_code_prefix, customer_city, customer_state] AS content
    FROM edits
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
)
SELECT customer_id, row_number() OVER account AS version_number,
       customer_unique_id, customer_zip_code_prefix, customer_city, customer_state,
       valid_from, lead(valid_from) OVER account AS valid_to, valid_to IS NULL AS is_current
FROM versions
WINDOW account AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
