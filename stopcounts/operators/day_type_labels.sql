WITH hol AS (SELECT DISTINCT holiday_date FROM holiday_dates),
cal AS (SELECT CAST(d AS DATE) AS service_date FROM range(DATE '2022-07-01', DATE '2026-07-01', INTERVAL 1 DAY) t(d))
SELECT service_date, CAST(isodow(service_date) AS INTEGER) AS iso_weekday,
    CASE WHEN service_date IN (SELECT holiday_date FROM hol) THEN 'holiday'
         WHEN isodow(service_date) >= 6 THEN 'weekend' ELSE 'weekday' END AS day_type
FROM cal
