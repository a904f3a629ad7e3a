SELECT CASE WHEN date = DATE '2025-03-16' THEN 'today' ELSE 'yesterday' END AS slice, *
FROM valid_actions
WHERE date IN (DATE '2025-03-16', DATE '2025-03-15')
