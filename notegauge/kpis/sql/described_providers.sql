-- The providers that have a name, a specialty and a department.
SELECT * FROM providers WHERE name IS NOT NULL AND specialty IS NOT NULL AND department IS NOT NULL
