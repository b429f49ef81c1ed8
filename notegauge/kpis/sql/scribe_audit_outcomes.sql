-- The audits of each scribe's notes.
WITH worked AS (
    SELECT DISTINCT scribe_id, encounter_id FROM scribe_activity WHERE encounter_id IS NOT NULL
), audited AS (
    SELECT *, revised_score::DECIMAL(18, 2) - original_score::DECIMAL(18, 2) AS change
    FROM worked LEFT JOIN (SELECT DISTINCT * FROM quality_audit_log) USING (encounter_id)
), top AS (
    SELECT DISTINCT ON (scribe_id) scribe_id, finding_category AS top_finding
    FROM audited
    WHERE finding_category IS NOT NULL
    GROUP BY scribe_id, finding_category
    ORDER BY count(*) DESC, finding_category
)
SELECT scribe_id, count(DISTINCT encounter_id) AS notes, count(audit_id) AS audits,
    count(*) FILTER (change < 0) AS downgrades, downgrades / nullif(audits, 0) AS downgrade_ratio,
    avg(round(1e4 * change)) / 1e4 AS avg_score_change, top_finding
FROM scribes LEFT JOIN audited USING (scribe_id) LEFT JOIN top USING (scribe_id)
GROUP BY scribe_id, top_finding
