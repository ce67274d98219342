WITH members AS (
    SELECT member.key AS field, broker_time,
           CASE WHEN member.type IN ('BIGINT', 'UBIGINT')
                THEN if(try_cast(member.value AS INT) IS NULL, 'larger integer', 'int32')
                WHEN member.type = 'DOUBLE'
                THEN if(abs(try_cast(member.value AS DOUBLE)) < 2 ** 63, 'fraction', 'larger integer')
                WHEN member.type = 'VARCHAR' THEN 'string'
                ELSE lower(member.type) END AS json_type
    FROM {{decoded_messages}}, json_each(doc) AS member
    UNION ALL
    SELECT NULL, broker_time, 'unparsed' FROM {{decoded_messages}} WHERE doc IS NULL
)
SELECT field, json_type,
       CASE WHEN field = 'duration_ms' THEN 'int32'
            WHEN field = 'completed' THEN 'boolean'
            WHEN field IN ('song_id', 'title', 'artist', 'user_id', 'timestamp', 'device', 'country')
            THEN 'string' END AS declared_type,
       count(*) AS messages, min(broker_time) AS first_seen, max(broker_time) AS last_seen
FROM members
GROUP BY ALL
