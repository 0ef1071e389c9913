SELECT 'top_destination' AS question, destination_city AS label, confirmed_revenue AS value
FROM top_destinations WHERE rank = 1
UNION ALL SELECT 'cancelled_bookings', NULL, cancelled FROM business_kpis
UNION ALL SELECT 'revenue_by_product', product_type, confirmed_revenue FROM product_mix
UNION ALL SELECT 'top_country', customer_country, customers FROM customers_by_country WHERE rank = 1
UNION ALL SELECT 'cancellation_rate', NULL, cancellation_rate_pct FROM business_kpis
UNION ALL SELECT 'mean_coverage', NULL, mean_coverage_pct FROM business_kpis
