SELECT b.bucket, b.lo AS lower_steps, b.hi AS upper_steps,
       CAST(count(p.session_id) AS BIGINT) AS session_count
FROM (VALUES ('1_3', 1, 3), ('4_6', 4, 6), ('7_9', 7, 9), ('10_30', 10, 30), ('30_60', 31, 60), ('60', 61, NULL))
     AS b(bucket, lo, hi)
LEFT JOIN profiles p ON p.step_length >= b.lo AND (b.hi IS NULL OR p.step_length <= b.hi)
GROUP BY b.bucket, b.lo, b.hi
