SELECT * FROM analysis_task WHERE task_id = 1
