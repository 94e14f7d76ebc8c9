-- How many buyers move between segments from one month's end to the next.
WITH numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY snapshot_month) AS snapshot FROM rfm_monthly_snapshots
), moves AS (
    SELECT later.snapshot_month, coalesce(earlier.rfm_segment, 'New') AS from_segment,
           later.rfm_segment AS to_segment, count(*) AS people
    FROM numbered later
    LEFT JOIN numbered earlier
           ON earlier.customer_unique_id = later.customer_unique_id AND earlier.snapshot = later.snapshot - 1
    GROUP BY ALL
)
SELECT *, people / sum(people) OVER (PARTITION BY snapshot_month, from_segment) AS share_of_origin FROM moves
