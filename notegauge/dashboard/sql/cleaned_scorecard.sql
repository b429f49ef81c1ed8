-- The scorecard of the fully described providers on cleaned visits.
WITH cleaned AS {clean_encounters}, described AS {described_providers}
FROM (WITH encounters AS (FROM cleaned), providers AS (FROM described) FROM {provider_scorecard})
