SELECT
    src_table,
    load_date,
    events,
    events - coalesce(len(lags), 0) AS undated,
    coalesce(len([l FOR l IN lags IF l > 660]), 0) AS over_limit,
    lags[(len(lags) * 50 + 99) // 100] AS p50_seconds,
    lags[(len(lags) * 95 + 99) // 100] AS p95_seconds,
    lags[-1] AS max_seconds
FROM (
    SELECT
        src_table,
        CAST(loaded_at AS DATE) AS load_date,
        count(*) AS events,
        list_sort(
            list((epoch_us(loaded_at) - epoch_us(commit_ts)) / 1e6) FILTER (commit_ts IS NOT NULL)
        ) AS lags
    FROM typed_events
    GROUP BY ALL
)
