-- The welcome series' inputs as whole numbers, once per lift in percent.
SELECT *, unnest([5, 8, 10, 15, 20, 25, 30]) AS lift
FROM (SELECT count(*) FILTER (cohort_index = 0) AS cohorts,
             sum(total_customers) FILTER (cohort_index = 0) AS people,
             count(*) FILTER (cohort_index = 1) AS rates,
             sum(round(100 * retention_rate)::BIGINT) FILTER (cohort_index = 1) AS hundredths,
             sum(active_customers) FILTER (cohort_index = 1) AS returned,
             sum(total_customers) FILTER (cohort_index = 1) AS could_return,
             (SELECT round(100 * avg_clv_per_customer)::BIGINT - 1000
              FROM clv_by_segment
              WHERE rfm_segment = 'Potential Loyalists') AS net_cents
      FROM cohort_retention)
WHERE rates > 0 AND net_cents IS NOT NULL
