-- Monthly figures before and after cleaning.
WITH given AS (
    SELECT strftime(encounter_date, '%Y-%m') AS month, count(*) AS raw_rows,
        count(*) FILTER (encounter_type = 'Telehealth') AS raw_telehealth,
        avg(round(1e4 * note_quality_score)) / 1e4 AS raw_avg_quality,
        avg(round(1e4 * note_turnaround_minutes)) / 1e4 AS raw_avg_tat
    FROM encounters GROUP BY 1
), cleaned AS (
    SELECT month, count(*) AS clean_rows,
        count(*) FILTER (encounter_type = 'Telehealth') AS clean_telehealth,
        avg(round(1e4 * note_quality_score)) / 1e4 AS clean_avg_quality,
        avg(round(1e4 * note_turnaround_minutes)) / 1e4 AS clean_avg_tat
    FROM {clean_encounters} GROUP BY 1
)
SELECT month, raw_rows, clean_rows, raw_telehealth, clean_telehealth,
    raw_avg_quality, clean_avg_quality, raw_avg_tat, clean_avg_tat
FROM given JOIN cleaned USING (month)
