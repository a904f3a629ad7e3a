SELECT s.step, s.from_page, s.to_page,
       CAST(coalesce(t.n, 0) AS BIGINT) AS transitions,
       CAST(coalesce(v.n, 0) AS BIGINT) AS visits,
       CASE WHEN coalesce(v.n, 0) = 0 THEN NULL
            ELSE ((200 * coalesce(t.n, 0) + v.n) // (2 * v.n)) / 100.0 END AS rate
FROM (VALUES (1, 1, 2), (2, 2, 3), (3, 3, 4)) AS s(step, from_page, to_page)
LEFT JOIN (
  SELECT from_page, to_page, count(*) AS n FROM (
    SELECT lag(page_id) OVER (PARTITION BY session_id ORDER BY action_time, page_id) AS from_page, page_id AS to_page
    FROM valid_actions WHERE page_id IS NOT NULL
  ) WHERE from_page IS NOT NULL GROUP BY 1, 2
) t ON t.from_page = s.from_page AND t.to_page = s.to_page
LEFT JOIN (
  SELECT page_id, count(*) AS n FROM valid_actions WHERE page_id IS NOT NULL GROUP BY 1
) v ON v.page_id = s.from_page
