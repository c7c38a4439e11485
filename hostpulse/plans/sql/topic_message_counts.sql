-- Messages and payload bytes per topic, plus a total row with a null topic.
SELECT topic, count(*) AS messages, CAST(coalesce(sum(octet_length(msg_value)), 0) AS BIGINT) AS payload_bytes
FROM topic_log GROUP BY topic
UNION ALL
SELECT NULL, count(*), CAST(coalesce(sum(octet_length(msg_value)), 0) AS BIGINT) FROM topic_log
