-- The telehealth test within each specialty that allows one.
SELECT specialty, n_telehealth, n_in_person,
    t_statistic, p_value, cohens_d, effect_size, significant
FROM {welch_tests}
WHERE specialty IS NOT NULL AND t_statistic IS NOT NULL
