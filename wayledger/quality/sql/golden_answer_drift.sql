WITH later(question, label, value) AS (
    (
        SELECT 'top_destination', destination_city, round(sum(confirmed_revenue), 2)
        FROM merged_bookings GROUP BY 2 ORDER BY 3 DESC, 2 LIMIT 1
    ) UNION ALL (
        SELECT 'top_country', customer_country, count(DISTINCT customer_id)
        FROM merged_bookings GROUP BY 2 ORDER BY 3 DESC, 2 LIMIT 1
    ) UNION ALL
    SELECT 'revenue_by_product', product_type, round(sum(confirmed_revenue), 2)
    FROM merged_bookings GROUP BY 2
    UNION ALL SELECT 'cancelled_bookings', NULL, count(*) FROM merged_bookings WHERE is_cancelled
    UNION ALL SELECT 'cancellation_rate', NULL, 100 * avg(is_cancelled::INT) FROM merged_bookings
    UNION ALL SELECT 'mean_coverage', NULL, avg(payment_coverage_pct) FROM merged_bookings
)
SELECT coalesce(old.question, later.question) AS question,
    coalesce(old.label, later.label) AS label,
    old.value AS before_value, later.value AS after_value, later.value - old.value AS difference,
    coalesce(abs(difference) > 0.005, old.value IS DISTINCT FROM later.value) AS changed
FROM golden_question_answers old
FULL JOIN later ON later.question = old.question AND later.label IS NOT DISTINCT FROM old.label
