WITH images AS (
    SELECT *, image AS doc FROM opened_messages WHERE src_table = 'orders' AND status = 'ok'
)
SELECT * FROM TYPED(images) WHERE order_id IS NOT NULL
