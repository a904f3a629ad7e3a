SELECT CAST(1 AS BIGINT) AS task_id, user_id, session_id, page_id,
       strftime(action_time, '%Y-%m-%d %H:%M:%S') AS action_time,
       search_keyword, click_category_id, click_product_id,
       CASE WHEN len(order_category_ids) > 0 THEN array_to_string(order_category_ids, ',') END AS order_category_ids,
       CASE WHEN len(order_product_ids) > 0 THEN array_to_string(order_product_ids, ',') END AS order_product_ids,
       CASE WHEN len(pay_category_ids) > 0 THEN array_to_string(pay_category_ids, ',') END AS pay_category_ids,
       CASE WHEN len(pay_product_ids) > 0 THEN array_to_string(pay_product_ids, ',') END AS pay_product_ids
FROM valid_actions
WHERE session_id IN (SELECT session_id FROM sample)
