WITH loads AS (
    SELECT
        src_table,
        loaded_at,
        count(*) AS size,
        epoch_us(loaded_at)
            - epoch_us(lag(loaded_at) OVER (PARTITION BY src_table ORDER BY loaded_at)) AS pause
    FROM cdc_events
    GROUP BY src_table, loaded_at
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (pause > 1800000000) OVER (PARTITION BY src_table ORDER BY loaded_at)
            AS period
    FROM loads
)
SELECT
    src_table,
    min(loaded_at) AS first_loaded_at,
    max(loaded_at) AS last_loaded_at,
    CAST(sum(size) AS BIGINT) AS events,
    first(pause // 1000000 ORDER BY loaded_at) AS silent_seconds_before
FROM numbered
GROUP BY src_table, period
