SELECT session_id, user_id, age, professional, city, sex, start_time, visit_length, step_length
FROM profiles WHERE age BETWEEN 20 AND 40
