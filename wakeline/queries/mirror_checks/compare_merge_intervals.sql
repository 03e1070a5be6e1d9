WITH scheduled AS (
    SELECT
        *,
        time_bucket(to_minutes(interval_minutes), loaded_at - INTERVAL 1 MICROSECOND)
            + to_minutes(interval_minutes) AS run_at
    FROM (SELECT *, unnest([10, 60, 360, 1440]) AS interval_minutes FROM typed_events WHERE usable)
)
SELECT
    src_table,
    interval_minutes,
    count(DISTINCT run_at) AS runs,
    count(*) AS events,
    count(DISTINCT (row_key, run_at)) AS row_writes,
    avg(epoch(run_at - loaded_at)) AS avg_wait_seconds
FROM scheduled
GROUP BY ALL
