-- The encounters that have a quality and a turnaround above zero.
SELECT * FROM {exact_encounters} WHERE q IS NOT NULL AND tat > 0
