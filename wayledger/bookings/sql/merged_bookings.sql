SELECT * FROM build_booking_analytics
UNION ALL
SELECT * FROM merge_incoming_records
