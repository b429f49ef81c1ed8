-- The unweighted means of the providers' means per specialty.
SELECT specialty, round(sum(round(1000 * avg_quality)) / count(*)) / 1000 AS avg_quality,
    round(sum(round(1000 * avg_tat)) / count(*)) / 1000 AS avg_tat, count(*) AS provider_count
FROM {cleaned_scorecard}
GROUP BY specialty
