SELECT DISTINCT ON (kafka_partition, msg_offset)
       kafka_partition, msg_offset, ingest_time,
       make_timestamp(CAST(split_part(value, ' ', 1) AS BIGINT) * 1000) AS event_time,
       split_part(value, ' ', 2) AS province, split_part(value, ' ', 3) AS city,
       CAST(split_part(value, ' ', 4) AS BIGINT) AS user_id,
       CAST(split_part(value, ' ', 5) AS BIGINT) AS ad_id
FROM ad_click_log
WHERE regexp_full_match(value, '[+-]?[0-9]+ [^ \t]+ [^ \t]+ [+-]?[0-9]+ [+-]?[0-9]+')
