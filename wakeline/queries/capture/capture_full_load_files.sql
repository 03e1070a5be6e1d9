SELECT
    src_table,
    row_key,
    'raw/public/' || src_table AS folder,
    'I' AS op,
    TIMESTAMP '2024-03-08' AS commit_ts,
    whole_row.*
FROM clean_rows
