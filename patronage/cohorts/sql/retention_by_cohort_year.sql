-- Retention at each month offset, pooled over a year's cohorts that are old enough to have reached it.
WITH horizon AS (
    SELECT max(cohort_month + to_months(cohort_index::INTEGER)) AS last_month FROM cohort_retention
), reached AS (
    SELECT *, unnest(generate_series(1, date_diff('month', cohort_month, (SELECT * FROM horizon)))) AS cohort_index
    FROM cohort_sizes
), pooled AS (
    SELECT year(cohort_month) AS cohort_year, cohort_index, count(*) AS cohorts,
           sum(total_customers)::BIGINT AS total_customers,
           coalesce(sum(active_customers), 0)::BIGINT AS active_customers
    FROM reached LEFT JOIN cohort_retention USING (cohort_month, total_customers, cohort_index)
    GROUP BY ALL
)
SELECT *, round(10000 * active_customers / total_customers) / 100 AS retention_rate FROM pooled
