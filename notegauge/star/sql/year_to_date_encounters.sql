-- Kept visits per calendar day and since 1 January.
SELECT full_date, count(encounter_id) AS encounters,
    (sum(count(encounter_id)) OVER (PARTITION BY year(full_date) ORDER BY full_date))::BIGINT
        AS ytd_encounters
FROM {dim_dates} LEFT JOIN {kept_encounters} ON encounter_date::DATE = full_date
GROUP BY full_date
