SELECT b.bucket, b.lo AS lower_seconds, b.hi AS upper_seconds,
       CAST(count(p.session_id) AS BIGINT) AS session_count
FROM (VALUES ('1s_3s', 1, 3), ('4s_6s', 4, 6), ('7s_9s', 7, 9), ('10s_30s', 10, 30), ('30s_60s', 31, 60),
             ('1m_3m', 61, 180), ('3m_10m', 181, 600), ('10m_30m', 601, 1800), ('30m', 1801, NULL))
     AS b(bucket, lo, hi)
LEFT JOIN profiles p ON p.visit_length >= b.lo AND (b.hi IS NULL OR p.visit_length <= b.hi)
GROUP BY b.bucket, b.lo, b.hi
