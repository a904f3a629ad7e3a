SELECT session_id, action_time,
       CAST(action_time AS DATE) AS day,
       strftime(action_time, '%Y%m%d') AS date_key,
       strftime(action_time, '%Y-%m-%d_%H') AS date_hour,
       strftime(action_time, '%H:%M:%S') AS time_of_day,
       CAST(action_time AS DATE) AS date_key_day
FROM valid_actions
