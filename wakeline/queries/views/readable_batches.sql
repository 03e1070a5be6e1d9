SELECT batch_no, content
FROM (
    SELECT
        file_name,
        TRY_CAST(regexp_extract(file_name, '\d+') AS BIGINT) AS batch_no,
        TRY_CAST(body AS JSON) AS content
    FROM replay_files
)
WHERE batch_no >= 1
    AND file_name = printf('batch_%05d.json', batch_no)
    AND json_type(content) = 'OBJECT'
