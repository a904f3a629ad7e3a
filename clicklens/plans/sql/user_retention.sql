SELECT first_day, CAST(date_diff('day', first_day, day) AS INTEGER) AS days_later, count(*) AS users,
       count(*) / max(count(*)) OVER (PARTITION BY first_day) AS share
FROM (SELECT DISTINCT user_id, CAST(action_time AS DATE) AS day,
             min(CAST(action_time AS DATE)) OVER (PARTITION BY user_id) AS first_day
      FROM valid_actions)
GROUP BY first_day, day
