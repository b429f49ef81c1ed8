-- The condition codes in order of first appearance.
SELECT condition_code, row_number() OVER (ORDER BY min(line_no)) AS code_id,
    min(line_no) AS first_line_no,
    first(description ORDER BY description IS NULL, line_no) AS description, count(*) AS line_count
FROM source_conditions
WHERE condition_code IS NOT NULL
GROUP BY condition_code
