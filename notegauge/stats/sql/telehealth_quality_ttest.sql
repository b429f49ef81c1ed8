-- The telehealth test over all encounters.
SELECT * EXCLUDE (specialty, is_overall) FROM {welch_tests} WHERE is_overall
