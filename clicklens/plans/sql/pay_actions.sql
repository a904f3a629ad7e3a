SELECT date, user_id, session_id, page_id, action_time, pay_category_ids, pay_product_ids, city_id
FROM valid_actions
WHERE len(pay_category_ids) > 0
