SELECT 'loaded' AS stage, * FROM build_booking_analytics
UNION ALL
SELECT 'merged', * FROM merged_bookings
