WITH p AS (
    SELECT DISTINCT period_start, period_end FROM period_counts
    WHERE period_start IS NOT NULL AND period_end IS NOT NULL
),
d AS (
    SELECT p.period_start, p.period_end, CAST(x AS DATE) AS day
    FROM p, range(p.period_start, p.period_end + INTERVAL 1 DAY, INTERVAL 1 DAY) t(x)
    WHERE p.period_end >= p.period_start
),
counts AS (
    SELECT period_start, period_end,
        CAST(count(*) AS INTEGER) AS all_days,
        CAST(count(*) FILTER (WHERE isodow(day) <= 5) AS INTEGER) AS mondays_to_fridays,
        CAST(count(*) FILTER (WHERE isodow(day) = 6) AS INTEGER) AS saturdays,
        CAST(count(*) FILTER (WHERE isodow(day) = 7) AS INTEGER) AS sundays,
        CAST(count(DISTINCT day) FILTER (WHERE day IN (SELECT holiday_date FROM holiday_dates)) AS INTEGER) AS holidays
    FROM d GROUP BY ALL
)
SELECT p.period_start, p.period_end, c.all_days, c.mondays_to_fridays, c.saturdays, c.sundays, c.holidays
FROM p LEFT JOIN counts c USING (period_start, period_end)
