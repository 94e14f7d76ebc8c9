-- Expected segment sizes over the next twelve months if past movements continue.
WITH RECURSIVE sizes AS (
    SELECT rfm_segment,
           count(*) FILTER (snapshot_month = (SELECT max(snapshot_month) FROM rfm_monthly_snapshots)) AS people
    FROM rfm_monthly_snapshots
    GROUP BY ALL
), chances AS (
    SELECT from_segment, to_segment, sum(people) / sum(sum(people)) OVER (PARTITION BY from_segment) AS chance
    FROM segment_migration
    GROUP BY from_segment, to_segment
    UNION ALL
    SELECT rfm_segment, rfm_segment, if(rfm_segment IN (SELECT from_segment FROM segment_migration), 0, 1)
    FROM sizes
), ahead AS (
    SELECT 0::BIGINT AS months_ahead, rfm_segment, people::DOUBLE AS expected_people FROM sizes
    UNION ALL
    SELECT months_ahead + 1, to_segment, sum(expected_people * chance)
    FROM ahead JOIN chances ON from_segment = rfm_segment
    WHERE months_ahead < 12
    GROUP BY ALL
)
SELECT * FROM ahead
