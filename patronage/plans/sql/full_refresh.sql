-- A full refresh's headline figures and the inputs of both campaign models.
SELECT * EXCLUDE (gross_margin, cost_per_outreach)
FROM analysis_date
POSITIONAL JOIN (SELECT count(*) AS scored_people, sum(cents) / 100 AS total_revenue FROM buyer_measures)
POSITIONAL JOIN winback_inputs
POSITIONAL JOIN retention_baseline
