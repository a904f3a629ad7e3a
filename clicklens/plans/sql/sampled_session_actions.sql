SELECT a.* FROM valid_actions a WHERE a.session_id IN (SELECT session_id FROM sample)
