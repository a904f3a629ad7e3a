SELECT line_id,
  NULLIF(regexp_extract(rec, '(?:^|\|)sessionid=([^|=]+)=*(?:\||$)', 1), '') AS session_id,
  CASE WHEN NULLIF(regexp_extract(rec, '(?:^|\|)searchKeywords=([^|=]+)=*(?:\||$)', 1), '') IS NOT NULL
       THEN list_filter(string_split(regexp_extract(rec, '(?:^|\|)searchKeywords=([^|=]+)=*(?:\||$)', 1), ','), lambda p: p <> '') END AS search_keywords,
  CASE WHEN NULLIF(regexp_extract(rec, '(?:^|\|)clickCategoryIds=([^|=]+)=*(?:\||$)', 1), '') IS NOT NULL
       THEN list_transform(list_filter(string_split(regexp_extract(rec, '(?:^|\|)clickCategoryIds=([^|=]+)=*(?:\||$)', 1), ','), lambda p: regexp_full_match(p, '[+-]?[0-9]+')), lambda p: CAST(p AS BIGINT)) END AS click_category_ids,
  CASE WHEN regexp_full_match(regexp_extract(rec, '(?:^|\|)visitLength=([^|=]+)=*(?:\||$)', 1), '[+-]?[0-9]+') THEN TRY_CAST(regexp_extract(rec, '(?:^|\|)visitLength=([^|=]+)=*(?:\||$)', 1) AS BIGINT) END AS visit_length,
  CASE WHEN regexp_full_match(regexp_extract(rec, '(?:^|\|)stepLength=([^|=]+)=*(?:\||$)', 1), '[+-]?[0-9]+') THEN TRY_CAST(regexp_extract(rec, '(?:^|\|)stepLength=([^|=]+)=*(?:\||$)', 1) AS BIGINT) END AS step_length,
  CASE WHEN regexp_full_match(regexp_extract(rec, '(?:^|\|)startTime=([^|=]+)=*(?:\||$)', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_STRPTIME(regexp_extract(rec, '(?:^|\|)startTime=([^|=]+)=*(?:\||$)', 1), '%Y-%m-%d %H:%M:%S') END AS start_time,
  CASE WHEN regexp_full_match(regexp_extract(rec, '(?:^|\|)age=([^|=]+)=*(?:\||$)', 1), '[+-]?[0-9]+') THEN TRY_CAST(regexp_extract(rec, '(?:^|\|)age=([^|=]+)=*(?:\||$)', 1) AS INTEGER) END AS age,
  NULLIF(regexp_extract(rec, '(?:^|\|)professional=([^|=]+)=*(?:\||$)', 1), '') AS professional,
  NULLIF(regexp_extract(rec, '(?:^|\|)city=([^|=]+)=*(?:\||$)', 1), '') AS city,
  NULLIF(regexp_extract(rec, '(?:^|\|)sex=([^|=]+)=*(?:\||$)', 1), '') AS sex
FROM (
  SELECT substr(body, 1, strpos(body, ',') - 1) AS line_id, substr(body, strpos(body, ',') + 1) AS rec
  FROM (SELECT substr(value, 2, length(value) - 2) AS body FROM session_dump
        WHERE starts_with(value, '(') AND ends_with(value, ')') AND contains(value, ','))
)
