WITH days AS (SELECT DISTINCT CAST(loaded_at AS DATE) AS load_date FROM cdc_events),
states AS (
    SELECT
        src_table,
        load_date,
        arg_max(op <> 'D', loaded_at) AS live,
        coalesce(arg_max(op <> 'D', loaded_at) FILTER (loaded_at < load_date), false) AS was_live
    FROM days JOIN load_winners ON CAST(loaded_at AS DATE) <= load_date
    GROUP BY src_table, row_key, load_date
)
SELECT
    src_table,
    load_date,
    count(*) FILTER (live) AS live_rows,
    count(*) FILTER (live AND NOT was_live) AS gained,
    count(*) FILTER (was_live AND NOT live) AS lost
FROM (SELECT *, unnest((SELECT list(src_table) FROM source_tables)) AS src_table FROM days)
LEFT JOIN states USING (src_table, load_date)
GROUP BY src_table, load_date
