-- Every event of the raw log, typed.
WITH parsed AS (SELECT *, TRY_CAST(payload AS JSON) AS doc FROM cdc_events)
SELECT * FROM TYPED(parsed)
