WITH steps AS (
    SELECT
        order_id,
        commit_ts,
        op <> 'D' AND order_status IS NOT DISTINCT FROM 'processing' AS waiting,
        bool_or(waiting) OVER (PARTITION BY order_id ORDER BY commit_ts, loaded_at, event_id)
            AS has_entered
    FROM dated_events
    WHERE src_table = 'orders'
)
SELECT order_id, min(commit_ts) AS entered_at, min(commit_ts) FILTER (NOT waiting) AS left_at
FROM steps
WHERE has_entered
GROUP BY order_id
HAVING coalesce(left_at, TIMESTAMP '2024-03-15') > entered_at + INTERVAL 24 HOUR
