SELECT session_id, user_id, search_keywords, click_category_ids, start_time, visit_length, step_length
FROM profiles
WHERE list_has_any(search_keywords, ['yoga mat', '茶具套装'])
  AND list_has_any(click_category_ids, [1, 2, 3]::BIGINT[])
