-- The providers with their specialty's turnaround target, which is null if it has none.
SELECT providers.*, own_target, coalesce(own_target, 45) AS target_tat
FROM providers LEFT JOIN (VALUES
    ('General Practice', 40), ('Internal Medicine', 45), ('Cardiology', 60), ('Orthopedics', 55),
    ('Neurology', 55), ('Dermatology', 35), ('Pediatrics', 38), ('Obstetrics', 50), ('Other', 45)
) targets(specialty, own_target) USING (specialty)
