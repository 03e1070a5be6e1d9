WITH RECURSIVE claims AS (
    SELECT DISTINCT customer_id, nullif(customer_unique_id, '') AS person
    FROM typed_events
    WHERE src_table = 'customers' AND usable
),
reachable(customer_id, other) AS (
    SELECT customer_id, customer_id FROM claims
    UNION
    SELECT r.customer_id, far.customer_id
    FROM reachable AS r
    JOIN claims AS near ON near.customer_id = r.other
    JOIN claims AS far ON far.person = near.person
)
SELECT customer_id, min(other) AS group_id, count(*) AS group_size FROM reachable GROUP BY 1
