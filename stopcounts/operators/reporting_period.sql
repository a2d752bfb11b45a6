SELECT service_date,
    date_trunc('month', service_date)::DATE AS month_start,
    last_day(service_date) AS month_end,
    make_date(year(service_date) - CASE WHEN month(service_date) < 7 THEN 1 ELSE 0 END, 7, 1) AS fiscal_year_start,
    make_date(year(service_date) + CASE WHEN month(service_date) < 7 THEN 0 ELSE 1 END, 6, 30) AS fiscal_year_end,
    CAST(year(service_date) + CASE WHEN month(service_date) < 7 THEN 0 ELSE 1 END AS INTEGER) AS fiscal_year
FROM (SELECT DISTINCT service_date FROM stop_day_counts WHERE service_date IS NOT NULL)
