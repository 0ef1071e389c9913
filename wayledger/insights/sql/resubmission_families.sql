WITH RECURSIVE links AS (
    SELECT DISTINCT run_id, min(run_id) OVER (PARTITION BY booking_id) AS other
    FROM incoming_records
), reach(run_id, reached) AS (
    SELECT run_id, run_id FROM links
    UNION
    SELECT reach.run_id, step.other
    FROM reach
    JOIN (SELECT * FROM links UNION SELECT other, run_id FROM links) step
        ON step.run_id = reach.reached
), members AS (
    SELECT run_id, min(reached) AS family_id FROM reach GROUP BY run_id
), families AS (
    SELECT family_id, count(DISTINCT run_id) AS family_runs,
        count(DISTINCT booking_id) AS family_bookings
    FROM members JOIN incoming_records USING (run_id)
    GROUP BY family_id
)
SELECT run_id, family_id, family_runs, family_bookings
FROM members JOIN families USING (family_id)
