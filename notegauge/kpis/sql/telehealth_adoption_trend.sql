-- Each specialty's monthly telehealth share.
WITH shares AS (
    SELECT month, specialty, count(*) AS total,
        count(*) FILTER (encounter_type = 'Telehealth') AS telehealth_count,
        round(1000 * telehealth_count / total) AS per_mille
    FROM {exact_encounters} JOIN providers USING (provider_id)
    WHERE month IS NOT NULL
    GROUP BY month, specialty
), recent AS (
    SELECT *, list(per_mille) OVER (PARTITION BY specialty ORDER BY month ROWS 2 PRECEDING) AS run
    FROM shares
)
SELECT month, specialty, total, telehealth_count, per_mille / 10 AS telehealth_pct,
    round(list_sum(run) / len(run)) / 10 AS moving_avg_3m, (run[-1] - run[-2]) / 10 AS pct_change,
    if(run[1] < run[2] AND run[2] < run[3], 'Uptrend (3 consecutive months)', NULL) AS trend_signal
FROM recent
