SELECT attempt,
    old.n + if(attempt >= 3, new.n, 0) AS bookings,
    old.n + if(attempt >= 3, new.n, 0) AS distinct_ids,
    if(attempt = 3, new.n, 0) AS added,
    attempt = 3 AND new.n > 0 AS published
FROM (VALUES (1), (2), (3), (4)) attempts(attempt),
    (SELECT count(*) AS n FROM kept_bookings) old,
    (SELECT count(*) AS n FROM added_records) new
