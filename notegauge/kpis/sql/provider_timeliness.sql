-- Each provider's compliance in tenths of a percent, beside the department's mean of the same.
SELECT provider_id, name, specialty, department, target_tat, count(*) AS total_notes,
    round(10 * sum(tat) / count(*)) / 10 AS avg_tat,
    round(1000 * count(*) FILTER (tat <= target_tat) / count(*)) AS own,
    sum(own) OVER peers / count(*) OVER peers AS department_mean
FROM {exact_encounters} JOIN {provider_targets} USING (provider_id)
WHERE tat > 0
GROUP BY provider_id, name, specialty, department, target_tat
WINDOW peers AS (PARTITION BY department)
