SELECT
    CASE WHEN len(pieces) >= 4 THEN pieces[2] END AS schema_name,
    CASE WHEN len(pieces) >= 4 THEN pieces[3] END AS table_name,
    coalesce(schema_name IN ('ecommerce', 'public'), false) AS included,
    count(DISTINCT file_path) AS file_count,
    count(*) AS row_count,
    count(*) FILTER (contains(file_path, 'public/') AND ends_with(file_path, '.parquet'))
        AS loadable_rows
FROM (SELECT *, string_split(file_path, '/') AS pieces FROM staged_changes)
GROUP BY 1, 2
