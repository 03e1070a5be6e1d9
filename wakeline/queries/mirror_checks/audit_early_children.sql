WITH stored AS (SELECT * FROM typed_events WHERE usable AND op <> 'D'),
pointers AS (
    SELECT
        src_table,
        row_key,
        column_name,
        parent,
        to_json(whole_row) ->> column_name AS parent_key,
        min(loaded_at) AS child_at
    FROM stored JOIN foreign_keys USING (src_table)
    GROUP BY ALL
),
arrivals AS (
    SELECT src_table AS parent, row_key AS parent_key, min(loaded_at) AS parent_at
    FROM stored
    GROUP BY ALL
)
SELECT
    src_table,
    column_name,
    count(*) AS links,
    count(*) FILTER (parent_at > child_at) AS early_links,
    count(*) - count(parent_at) AS parentless_links,
    max(epoch(parent_at - child_at)) FILTER (parent_at > child_at) AS max_wait_seconds
FROM pointers
LEFT JOIN arrivals USING (parent, parent_key)
WHERE parent_key IS NOT NULL
GROUP BY ALL
