-- Score changes per finding, and the specialty that it hits most.
WITH audits AS (
    SELECT finding_category, encounter_id,
        round(1000 * original_score) AS before, round(1000 * revised_score) AS after
    FROM quality_audit_log
), findings AS (
    SELECT finding_category, count(*) AS audits_count,
        round(sum(before) / count(before)) / 1000 AS avg_original_score,
        round(sum(after) / count(after)) / 1000 AS avg_revised_score,
        round(sum(after - before) / count(after - before)) / 1000 AS avg_score_change,
        round(coalesce(sum(before - after) FILTER (after < before), 0) / count(*)) / 1000
            AS avg_downgrade_amount,
        count(*) FILTER (after < before) AS downgrades,
        count(*) FILTER (after >= before) AS upgrades_or_same,
        round(1000 * downgrades / count(*)) / 10 AS downgrade_rate_pct
    FROM audits
    GROUP BY finding_category
), hit AS (
    SELECT DISTINCT ON (finding_category) finding_category, specialty AS most_affected_specialty
    FROM audits JOIN encounters USING (encounter_id) JOIN providers USING (provider_id)
    GROUP BY finding_category, specialty
    ORDER BY count(*) DESC, specialty NULLS LAST
)
SELECT * FROM findings LEFT JOIN hit USING (finding_category) WHERE audits_count >= 3
