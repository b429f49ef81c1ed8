-- Every day of the encounters' range.
SELECT strftime(d, '%Y%m%d')::INT AS date_key, d::DATE AS full_date, year(d)::INT AS year,
    quarter(d)::INT AS quarter, month(d)::INT AS month_num, monthname(d) AS month_name,
    weekofyear(d)::INT AS week_of_year, (isodow(d) - 1)::INT AS day_of_week,
    dayname(d) AS day_name, isodow(d) >= 6 AS is_weekend, day(d) = 1 AS is_month_start,
    d = last_day(d) AS is_month_end
FROM (
    SELECT unnest(generate_series(
        min(encounter_date)::DATE, max(encounter_date)::DATE, INTERVAL 1 DAY)) AS d
    FROM encounters
)
