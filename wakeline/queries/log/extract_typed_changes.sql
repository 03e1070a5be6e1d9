SELECT
    event_id,
    src_table,
    op,
    commit_ts,
    whole_row.*,
    list_sort(bad_numbers || bad_times) AS unreadable_columns
FROM typed_events
JOIN source_tables USING (src_table)
