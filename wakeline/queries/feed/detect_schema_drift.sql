WITH seen AS (
    SELECT
        src_table,
        loaded_at,
        unnest(list_distinct(json_keys(TRY_CAST(payload AS JSON)))) AS column_name
    FROM cdc_events JOIN source_tables USING (src_table)
),
totals AS (SELECT src_table, count(*) AS total FROM cdc_events GROUP BY src_table)
SELECT
    src_table,
    column_name AS field_name,
    kind IS NOT NULL AS declared,
    count(loaded_at) AS events_with,
    coalesce(total, 0) - count(loaded_at) AS events_without,
    min(loaded_at) AS first_loaded_at,
    max(loaded_at) AS last_loaded_at
FROM seen
FULL JOIN source_columns USING (src_table, column_name)
LEFT JOIN totals USING (src_table)
WHERE column_name NOT IN ('Op', 'dms_commit_ts')
GROUP BY src_table, column_name, kind, total
