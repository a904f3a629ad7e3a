SELECT session_id, start_time,
       start_time < TIMESTAMP '2025-03-15 00:00:00' AS is_before,
       start_time > TIMESTAMP '2025-03-15 00:00:00' AS is_after,
       date_diff('second', TIMESTAMP '2025-03-15 00:00:00', start_time) AS gap_seconds
FROM sessions
