-- The exported providers, numbered by stated workload and classified.
WITH rules(priority, pattern, specialty, department) AS (VALUES
    (1, 'general|family|primary', 'General Practice', 'Primary Care'),
    (2, 'internal', 'Internal Medicine', 'Internal Medicine'),
    (3, 'cardio|heart', 'Cardiology', 'Heart Center'),
    (4, 'ortho|bone', 'Orthopedics', 'Musculoskeletal'),
    (5, 'neuro', 'Neurology', 'Neuro Center'),
    (6, 'derma|skin', 'Dermatology', 'Skin & Allergy'),
    (7, 'pediat', 'Pediatrics', 'Pediatrics'),
    (8, 'obstet|gynec', 'Obstetrics', 'Women''s Health'),
    (9, '', 'Other', 'General')
), typed AS (
    SELECT DISTINCT ON (provider_uid) provider_uid,
        'Dr. ' || regexp_replace(name, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS name,
        specialty, department,
        coalesce(try_cast(regexp_extract(stated_encounters,
            '^[\s\v\x85\pZ]*([+-]?\d+(\.\d+)?)[\s\v\x85\pZ]*$', 1) AS DOUBLE), 0) AS encounter_count
    FROM source_providers JOIN rules ON regexp_matches(coalesce(lower(specialty_text), ''), pattern)
    ORDER BY priority
)
SELECT 100 + row_number() OVER (ORDER BY encounter_count DESC, provider_uid) AS provider_id, *
FROM typed
