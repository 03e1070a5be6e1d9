SELECT
    coalesce(COLUMNS('_id$|_status$'), ''),
    coalesce(strftime(COLUMNS('_timestamp$|_at$|_date$'), '%Y-%m-%d %H:%M:%S'), '')
FROM (SELECT order_row.* FROM live_rows WHERE src_table = 'orders')
