WITH runs AS (
    SELECT run_id, row_number() OVER (ORDER BY min(landed_at), run_id) AS run_order,
        count(DISTINCT line_no) AS received, count(DISTINCT booking_id) AS ids
    FROM incoming_records
    GROUP BY run_id
), firsts AS (
    SELECT min(run_order) AS run_order
    FROM incoming_records JOIN runs USING (run_id)
    WHERE booking_id NOT IN (SELECT booking_id FROM kept_bookings)
    GROUP BY booking_id
), counted AS (
    SELECT *, (SELECT count(*) FROM firsts WHERE firsts.run_order = runs.run_order) AS added
    FROM runs
), sized AS (
    SELECT *, (
        (SELECT count(*) FROM kept_bookings) + sum(added) OVER (ORDER BY run_order)
    )::BIGINT AS rows_after
    FROM counted
)
SELECT run_id, run_order, received, received - ids AS repeated, ids - added AS already_present,
    added, rows_after - added AS rows_before, rows_after
FROM sized
