SELECT day,
  count(*) FILTER (WHERE known) AS session_count,
  CASE WHEN count(*) FILTER (WHERE known) = 0 THEN NULL ELSE ((200 * count(*) FILTER (WHERE known AND visit_length BETWEEN 1 AND 3) + count(*) FILTER (WHERE known)) // (2 * count(*) FILTER (WHERE known))) / 100.0 END AS visit_length_1s_3s_ratio,
  CASE WHEN count(*) FILTER (WHERE known) = 0 THEN NULL ELSE ((200 * count(*) FILTER (WHERE known AND visit_length BETWEEN 4 AND 6) + count(*) FILTER (WHERE known)) // (2 * count(*) FILTER (WHERE known))) / 100.0 END AS visit_length_4s_6s_ratio,
  CASE WHEN count(*) FILTER (WHERE known) = 0 THEN NULL ELSE ((200 * count(*) FILTER (WHERE known AND visit_length BETWEEN 7 AND 9) + count(*) FILTER (WHERE known)) // (2 * count(*) FILTER (WHERE known))) / 100.0 END AS visit_length_7s_9s_ratio,
  CASE WHEN count(*) FILTER (WHERE known) = 0 THEN NULL ELSE ((200 * count(*) FILTER (WHERE known AND visit_length BETWEEN 10 AND 30) + count(*) FILTER (WHERE known)) // (2 * count(*) FILTER (WHERE known))) / 100.0 END AS visit_length_10s_30s_ratio,
  CASE WHEN count(*) FILTER (WHERE known) = 0 THEN NULL ELSE ((200 * count(*) FILTER (WHERE known AND visit_length BETWEEN 31 AND 60) + count(*) FILTER (WHERE known)) // (2 * count(*) FILTER (WHERE known))) / 100.0 END AS visit_length_30s_60s_ratio,
  CASE WHEN count(*) FILTER (WHERE known) = 0 THEN NULL ELSE ((200 * count(*) FILTER (WHERE known AND visit_length BETWEEN 61 AND 180) + count(*) FILTER (WHERE known)) // (2 * count(*) FILTER (WHERE known))) / 100.0 END AS visit_length_1m_3m_ratio,
  CASE WHEN count(*) FILTER (WHERE known) = 0 THEN NULL ELSE ((200 * count(*) FILTER (WHERE known AND visit_length BETWEEN 181 AND 600) + count(*) FILTER (WHERE known)) // (2 * count(*) FILTER (WHERE known))) / 100.0 END AS visit_length_3m_10m_ratio,
  CASE WHEN count(*) FILTER (WHERE known) = 0 THEN NULL ELSE ((200 * count(*) FILTER (WHERE known AND visit_length BETWEEN 601 AND 1800) + count(*) FILTER (WHERE known)) // (2 * count(*) FILTER (WHERE known))) / 100.0 END AS visit_length_10m_30m_ratio,
  CASE WHEN count(*) FILTER (WHERE known) = 0 THEN NULL ELSE ((200 * count(*) FILTER (WHERE known AND visit_length >= 1801) + count(*) FILTER (WHERE known)) // (2 * count(*) FILTER (WHERE known))) / 100.0 END AS visit_length_30m_ratio,
  CASE WHEN count(*) FILTER (WHERE known) = 0 THEN NULL ELSE ((200 * count(*) FILTER (WHERE known AND step_length BETWEEN 1 AND 3) + count(*) FILTER (WHERE known)) // (2 * count(*) FILTER (WHERE known))) / 100.0 END AS step_length_1_3_ratio,
  CASE WHEN count(*) FILTER (WHERE known) = 0 THEN NULL ELSE ((200 * count(*) FILTER (WHERE known AND step_length BETWEEN 4 AND 6) + count(*) FILTER (WHERE known)) // (2 * count(*) FILTER (WHERE known))) / 100.0 END AS step_length_4_6_ratio,
  CASE WHEN count(*) FILTER (WHERE known) = 0 THEN NULL ELSE ((200 * count(*) FILTER (WHERE known AND step_length BETWEEN 7 AND 9) + count(*) FILTER (WHERE known)) // (2 * count(*) FILTER (WHERE known))) / 100.0 END AS step_length_7_9_ratio,
  CASE WHEN count(*) FILTER (WHERE known) = 0 THEN NULL ELSE ((200 * count(*) FILTER (WHERE known AND step_length BETWEEN 10 AND 30) + count(*) FILTER (WHERE known)) // (2 * count(*) FILTER (WHERE known))) / 100.0 END AS step_length_10_30_ratio,
  CASE WHEN count(*) FILTER (WHERE known) = 0 THEN NULL ELSE ((200 * count(*) FILTER (WHERE known AND step_length BETWEEN 31 AND 60) + count(*) FILTER (WHERE known)) // (2 * count(*) FILTER (WHERE known))) / 100.0 END AS step_length_30_60_ratio,
  CASE WHEN count(*) FILTER (WHERE known) = 0 THEN NULL ELSE ((200 * count(*) FILTER (WHERE known AND step_length >= 61) + count(*) FILTER (WHERE known)) // (2 * count(*) FILTER (WHERE known))) / 100.0 END AS step_length_60_ratio
FROM (
  SELECT d.date AS day, d.visit_length, d.step_length, u.user_id IS NOT NULL AS known
  FROM (
    SELECT date, session_id, min(user_id) AS user_id,
           date_diff('second', min(action_time), max(action_time)) AS visit_length, count(*) AS step_length
    FROM valid_actions WHERE date IS NOT NULL GROUP BY date, session_id
  ) d LEFT JOIN user_info u ON d.user_id = u.user_id
)
GROUP BY day
