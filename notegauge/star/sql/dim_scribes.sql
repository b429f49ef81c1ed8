-- Scribes with their experience tier.
SELECT scribe_id, name, experience_months, shift,
    CASE WHEN experience_months BETWEEN 1 AND 6 THEN 'Junior'
        WHEN experience_months BETWEEN 7 AND 18 THEN 'Mid'
        WHEN experience_months BETWEEN 19 AND 100 THEN 'Senior' END AS experience_tier
FROM scribes
