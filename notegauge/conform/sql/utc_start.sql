-- The enclosing row's start_text in UTC, null unless it is a real time of the expected form.
SELECT try_strptime(start_text[:19], '%Y-%m-%dT%H:%M:%S')
    - to_minutes(if(start_text[20] = '-', -1, 1) * coalesce(
        60 * try_cast(start_text[21:22] AS INT) + try_cast(start_text[24:25] AS INT), 0))
WHERE regexp_full_match(start_text,
    '\d\d\d\d-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]([01]\d|2[0-3]):[0-5]\d)')
    AND start_text NOT LIKE '0000%'
