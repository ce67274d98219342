WITH texts AS (SELECT *, trim(event_time, ' ') AS text FROM legacy_plays)
SELECT * EXCLUDE (text) REPLACE (
    CASE WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?)?')
         THEN try_cast(text AS TIMESTAMP)
         WHEN regexp_full_match(
             text, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)')
         THEN make_timestamp(epoch_us(try_cast(text AS TIMESTAMPTZ)))
    END AS event_time)
FROM texts
