-- Each patient's gaps by risk.
SELECT patient_id, count(*) AS visits, max(encounter_date) AS last_visit,
    max(days_to_next) AS longest_gap_days,
    count(*) FILTER (risk_level LIKE 'HIGH%') AS high_gaps,
    count(*) FILTER (risk_level LIKE 'MEDIUM%') AS medium_gaps,
    count(*) FILTER (risk_level LIKE 'LOW%') AS low_gaps,
    CASE WHEN high_gaps > 0 THEN 'HIGH' WHEN medium_gaps > 0 THEN 'MEDIUM'
        WHEN low_gaps > 0 THEN 'LOW' ELSE 'Normal' END AS worst_risk
FROM {visit_gaps}
GROUP BY patient_id
