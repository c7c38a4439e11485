-- Messages and payload bytes per topic and UTC minute of arrival.
SELECT topic, make_timestamp(CAST(floor(epoch_us(arrived_at) / 60000000) AS BIGINT) * 60000000)::TIMESTAMPTZ AS minute_start,
       count(*) AS messages, CAST(coalesce(sum(octet_length(msg_value)), 0) AS BIGINT) AS payload_bytes
FROM topic_log GROUP BY 1, 2
