-- Kept visits for every specialty and month that occur.
WITH visits AS (
    SELECT specialty, strftime(encounter_date, '%Y-%m') AS month
    FROM {kept_encounters} JOIN providers USING (provider_id)
    WHERE specialty IS NOT NULL AND encounter_date IS NOT NULL
), grid AS (
    SELECT specialty, unnest((SELECT list(DISTINCT month) FROM visits)) AS month, specialty_total
    FROM (SELECT specialty, count(*) AS specialty_total FROM visits GROUP BY specialty)
)
SELECT specialty, month, count(visits.month) AS encounters, specialty_total
FROM grid LEFT JOIN visits USING (specialty, month)
GROUP BY specialty, month, specialty_total
