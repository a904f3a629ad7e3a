SELECT session_id, user_id, age, professional, city, sex, start_time, visit_length, step_length
FROM profiles
WHERE professional IN ('engineer', 'nurse') AND city IN ('Kelmora', 'Marrow Bay', 'São Tevo')
