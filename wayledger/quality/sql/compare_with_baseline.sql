SELECT a.stage, a.measure, e.figure AS expected, a.figure AS actual,
    e.figure IS NOT DISTINCT FROM a.figure OR coalesce(
        a.measure IN
            ('total_amount', 'confirmed_revenue', 'approved_paid_amount', 'mean_coverage_pct')
        AND abs(round(a.figure * 100) - round(e.figure * 100)) <= greatest(1, abs(e.figure) * 1e-7),
        false
    ) AS ok
FROM staged_figures a JOIN staged_figures e ON e.measure = a.measure AND e.stage = 'loaded'
