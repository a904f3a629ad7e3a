SELECT day, hour, hour_count AS session_count FROM strata
