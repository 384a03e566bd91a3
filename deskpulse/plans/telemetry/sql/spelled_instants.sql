-- The UTC time of every well-formed spelling in the tables.
WITH parts AS (
    SELECT ts, regexp_extract(ts, '^(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):\d\d:[0-5]\d(?:\.\d{1,6})?)'
                                  || '(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))$', ['wall', 'sign', 'h', 'm']) AS p
    FROM (SELECT ts FROM ${checked_messages} UNION SELECT reading_ts FROM vitals_history)
    WHERE ts NOT LIKE '0000%'
)
SELECT ts, try_cast(p.wall AS TIMESTAMP)
           - to_minutes(coalesce(try_cast(p.sign || p.h AS INT) * 60 + try_cast(p.sign || p.m AS INT), 0)) AS instant
FROM parts
