-- Welch's test over all encounters, and within each named specialty.
WITH scores AS (
    SELECT specialty, if(encounter_type = 'Telehealth', 10000 * q, NULL) AS remote,
        if(encounter_type = 'In-Person', 10000 * q, NULL) AS present
    FROM {exact_encounters} LEFT JOIN providers USING (provider_id)
), tests AS (
    SELECT specialty, grouping(specialty) = 1 AS is_overall,
        count(remote) AS n1, sum(remote) / n1 AS m1, var_samp(remote) AS v1,
        count(present) AS n2, sum(present) / n2 AS m2, var_samp(present) AS v2,
        (m1 - m2) / nullif(sqrt(v1 / n1 + v2 / n2), 0) AS t,
        (v1 / n1 + v2 / n2) ^ 2
            / nullif((v1 / n1) ^ 2 / (n1 - 1) + (v2 / n2) ^ 2 / (n2 - 1), 0) AS freedom,
        if(v1 + v2 = 0, 0, (m1 - m2) / sqrt((v1 + v2) / 2)) AS d
    FROM scores
    GROUP BY ROLLUP (specialty)
)
SELECT specialty, is_overall,
    n1 AS n_telehealth, round(m1) / 10000 AS mean_telehealth,
    round(sqrt(v1)) / 10000 AS std_telehealth,
    n2 AS n_in_person, round(m2) / 10000 AS mean_in_person,
    round(sqrt(v2)) / 10000 AS std_in_person,
    round(t, 4) AS t_statistic, round(p, 4) AS p_value, round(d, 4) AS cohens_d,
    ['negligible', 'small', 'medium', 'large']
        [1 + (abs(d) >= 0.2)::INT + (abs(d) >= 0.5)::INT + (abs(d) >= 0.8)::INT] AS effect_size,
    coalesce(p < 0.05, false) AS significant
FROM (SELECT *, {t_p_value} AS p FROM tests)
