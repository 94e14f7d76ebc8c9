-- The number of new customers in each month.
SELECT cohort_month, count(*) AS total_customers FROM customer_cohorts GROUP BY ALL
