-- The mean number of new customers per month and their mean second-month retention.
SELECT avg(total_customers) FILTER (cohort_index = 0) AS avg_monthly_new_customers,
       avg(retention_rate) FILTER (cohort_index = 1) AS second_month_retention_rate
FROM cohort_retention
