SELECT DISTINCT user_id
FROM (
  SELECT DISTINCT ON (kafka_partition, msg_offset)
         CAST(make_timestamp(CAST(split_part(value, ' ', 1) AS BIGINT) * 1000) AS DATE) AS day,
         split_part(value, ' ', 2) AS province, CAST(split_part(value, ' ', 4) AS BIGINT) AS user_id,
         CAST(split_part(value, ' ', 5) AS BIGINT) AS ad_id
  FROM ad_click_log
  WHERE regexp_full_match(value, '[+-]?[0-9]+ [^ \t]+ [^ \t]+ [+-]?[0-9]+ [+-]?[0-9]+')
)
GROUP BY user_id, ad_id, day
HAVING count(*) > 2
