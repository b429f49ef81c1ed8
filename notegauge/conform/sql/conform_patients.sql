-- The exported patients, numbered and typed.
SELECT row_number() OVER (ORDER BY patient_uid) AS patient_id, patient_uid,
    regexp_replace(first_name, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') || ' '
        || regexp_replace(last_name, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS name,
    CASE WHEN regexp_full_match(birthdate, '\d\d\d\d-\d\d-\d\d') AND birthdate NOT LIKE '0000%'
        THEN try_cast(birthdate AS DATE) END AS date_of_birth,
    upper(gender[:1]) || lower(gender[2:]) AS gender, zip AS zip_code, city, state
FROM source_patients
