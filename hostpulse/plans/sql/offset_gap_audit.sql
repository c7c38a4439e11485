-- Offset range, message count, missing offsets and arrival span per topic partition.
SELECT topic, kafka_partition, min(kafka_offset) AS first_offset, max(kafka_offset) AS last_offset,
       count(*) AS messages, max(kafka_offset) - min(kafka_offset) + 1 - count(*) AS missing_offsets,
       min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival
FROM topic_log GROUP BY topic, kafka_partition
