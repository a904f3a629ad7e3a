SELECT time_bucket(INTERVAL 1 HOUR, event_time) AS window_start,
       time_bucket(INTERVAL 1 HOUR, event_time) + INTERVAL 1 HOUR AS window_end,
       province, city, ad_id, count(*) AS clicks
FROM (
  SELECT DISTINCT ON (kafka_partition, msg_offset)
         kafka_partition, msg_offset,
         make_timestamp(CAST(split_part(value, ' ', 1) AS BIGINT) * 1000) AS event_time,
         split_part(value, ' ', 2) AS province, split_part(value, ' ', 3) AS city,
         CAST(split_part(value, ' ', 5) AS BIGINT) AS ad_id
  FROM ad_click_log
  WHERE regexp_full_match(value, '[+-]?[0-9]+ [^ \t]+ [^ \t]+ [+-]?[0-9]+ [+-]?[0-9]+')
)
GROUP BY 1, 2, 3, 4, 5
