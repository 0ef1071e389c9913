SELECT provider_kind, if(provider_kind = 'airline', airline, hotel_name) AS provider,
    count(*) AS bookings,
    round(sum(confirmed_revenue), 2) AS confirmed_revenue,
    100 * avg(is_cancelled::INT) AS cancellation_rate_pct
FROM build_booking_analytics, unnest(['airline', 'hotel']) kinds(provider_kind)
WHERE provider IS NOT NULL
GROUP BY 1, 2
