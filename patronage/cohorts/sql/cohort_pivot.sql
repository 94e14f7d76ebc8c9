-- The retention rate of every cohort at every observed offset, null where nobody ordered.
SELECT strftime(cohort_month, '%Y-%m') AS cohort, cohort_index, retention_rate
FROM (SELECT cohort_month, unnest((SELECT list(DISTINCT cohort_index) FROM cohort_retention)) AS cohort_index
      FROM cohort_sizes)
LEFT JOIN cohort_retention USING (cohort_month, cohort_index)
WHERE cohort_index IS NOT NULL
