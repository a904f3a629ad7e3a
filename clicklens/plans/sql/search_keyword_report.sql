SELECT keyword, count(*) AS searches, count(DISTINCT s.session_id) AS sessions, count(DISTINCT s.user_id) AS users,
       count(DISTINCT CASE WHEN last_click > action_time THEN s.session_id END) AS clicked_sessions
FROM (SELECT *, trim(regexp_replace(nfc_normalize(lower(search_keyword)), '[\s\x{0B}\x{85}\p{Z}]+', ' ', 'g')) AS keyword
      FROM valid_actions WHERE search_keyword IS NOT NULL) s
LEFT JOIN (SELECT session_id, max(action_time) AS last_click FROM valid_actions
           WHERE click_product_id IS NOT NULL GROUP BY session_id) c ON s.session_id = c.session_id
WHERE keyword <> ''
GROUP BY keyword
