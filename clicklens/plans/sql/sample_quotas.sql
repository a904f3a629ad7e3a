SELECT day, hour, hour_count, day_count, quota FROM quotas
