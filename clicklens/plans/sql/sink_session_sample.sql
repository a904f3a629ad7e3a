SELECT CAST(1 AS BIGINT) AS task_id, session_id,
       strftime(start_time, '%Y-%m-%d %H:%M:%S') AS start_time,
       CASE WHEN len(search_keywords) > 0 THEN array_to_string(search_keywords, ',') END AS search_keywords,
       CASE WHEN len(click_category_ids) > 0 THEN array_to_string(click_category_ids, ',') END AS click_category_ids
FROM sample
