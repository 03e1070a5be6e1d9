-- A bad event stays pending, so every run from the first failure on fails too.
WITH runs AS (
    SELECT
        run_no,
        run_time,
        NOT EXISTS (FROM typed_events WHERE loaded_at < run_time AND len(bad_numbers) > 0) AS good
    FROM (VALUES
        (1, TIMESTAMP '2024-03-02'), (2, TIMESTAMP '2024-03-08'),
        (3, TIMESTAMP '2024-03-12'), (4, TIMESTAMP '2024-03-15')
    ) AS planned(run_no, run_time)
),
due AS (
    SELECT e.*, run_no AS first_run, good AS consumed
    FROM typed_events AS e
    ASOF JOIN runs ON e.loaded_at < runs.run_time
),
winners AS (
    SELECT * FROM due
    WHERE consumed AND usable
    QUALIFY row_number() OVER (
        PARTITION BY src_table, row_key, first_run
        ORDER BY commit_ts DESC NULLS FIRST, loaded_at DESC, event_id DESC
    ) = 1
),
stored AS (
    SELECT run_no, src_table, arg_max(op = 'D', first_run) AS deleted
    FROM runs JOIN winners ON first_run <= run_no
    GROUP BY run_no, src_table, row_key
    HAVING bool_or(op <> 'D')
),
taken AS (
    SELECT run_no, src_table, len(bad_numbers) > 0 AS bad
    FROM runs JOIN due ON first_run = run_no OR (first_run < run_no AND NOT consumed)
)
SELECT
    run_no,
    src_table,
    if(good, 'SUCCEEDED', 'FAILED') AS state,
    count(bad) AS taken_events,
    count(*) FILTER (bad) AS bad_events,
    count(*) FILTER (NOT deleted) AS live_rows,
    count(*) FILTER (deleted) AS deleted_rows
FROM (SELECT *, unnest((SELECT list(src_table) FROM source_tables)) AS src_table FROM runs)
LEFT JOIN (FROM taken UNION ALL BY NAME FROM stored) USING (run_no, src_table)
GROUP BY ALL
