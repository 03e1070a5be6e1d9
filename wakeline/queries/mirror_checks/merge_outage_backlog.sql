WITH runs AS (
    SELECT
        *,
        row_number() OVER in_order AS place,
        count(*) FILTER (state = 'SUCCEEDED') OVER in_order AS successes,
        max(scheduled_time) FILTER (state = 'SUCCEEDED') OVER in_order AS last_good_at,
        min(scheduled_time) FILTER (state = 'SUCCEEDED')
            OVER (ORDER BY scheduled_time DESC, run_id DESC) AS recovered_at
    FROM task_runs
    WHERE task_name = 'T_MERGE_MIRROR' AND state IN ('FAILED', 'SUCCEEDED')
    WINDOW in_order AS (ORDER BY scheduled_time, run_id)
),
streaks AS (
    SELECT arg_min(run_id, place) AS first_run_id, count(*) AS failed_runs, last_good_at, recovered_at
    FROM runs
    WHERE state = 'FAILED'
    GROUP BY successes, last_good_at, recovered_at
)
SELECT
    *,
    (
        SELECT count(*) FROM cdc_events
        WHERE loaded_at > coalesce(last_good_at, '-infinity')
            AND loaded_at <= coalesce(recovered_at, 'infinity')
    ) AS backlog_events
FROM streaks
