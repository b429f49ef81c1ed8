-- Visits per specialty and calendar month.
SELECT * FROM (
    SELECT specialty, month(encounter_date) AS month_num
    FROM encounters JOIN providers USING (provider_id)
    UNION ALL
    SELECT specialty, 0 FROM encounters JOIN providers USING (provider_id)
) PIVOT (count(*) FOR month_num IN (
    1 AS jan, 2 AS feb, 3 AS mar, 4 AS apr, 5 AS may, 6 AS jun,
    7 AS jul, 8 AS aug, 9 AS sep, 10 AS oct, 11 AS nov, 12 AS dec_, 0 AS total))
