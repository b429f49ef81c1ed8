-- The monthly KPIs of cleaned visits, with growth.
WITH cleaned AS {clean_encounters}
FROM (
    WITH encounters AS (FROM cleaned)
    SELECT k.* RENAME (completion_rate_pct AS completion_rate),
        encounter_growth_pct, quality_change_pct
    FROM {monthly_executive_kpis} k JOIN {monthly_trend_alerts} USING (month)
)
