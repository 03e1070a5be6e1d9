WITH stays AS (
    SELECT * FROM dated_events
    WHERE src_table = 'orders' AND op <> 'D' AND order_status IS NOT NULL
    QUALIFY order_status IS DISTINCT FROM
        lag(order_status) OVER (PARTITION BY row_key ORDER BY commit_ts, loaded_at, event_id)
),
moves AS (
    SELECT
        order_status AS from_status,
        lead(order_status) OVER in_order AS to_status,
        (epoch_us(lead(commit_ts) OVER in_order) - epoch_us(commit_ts)) / 1e6 AS duration
    FROM stays
    WINDOW in_order AS (PARTITION BY row_key ORDER BY commit_ts, loaded_at, event_id)
)
SELECT
    from_status,
    to_status,
    count(*) AS transitions,
    avg(duration) AS avg_seconds,
    max(duration) AS max_seconds
FROM moves
WHERE to_status IS NOT NULL
GROUP BY ALL
