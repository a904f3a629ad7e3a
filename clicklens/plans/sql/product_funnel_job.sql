WITH touches AS (
  SELECT user_id, action_time, 0 AS step, click_product_id AS product_id FROM valid_actions
  UNION ALL SELECT user_id, action_time, 1, unnest(order_product_ids) FROM valid_actions
  UNION ALL SELECT user_id, action_time, 2, unnest(pay_product_ids) FROM valid_actions
),
ordered AS (
  SELECT DISTINCT o.* FROM touches o JOIN touches c USING (user_id, product_id)
  WHERE o.step = 1 AND c.step = 0 AND o.action_time > c.action_time
),
paid AS (
  SELECT DISTINCT p.user_id, p.product_id FROM touches p JOIN ordered o USING (user_id, product_id)
  WHERE p.step = 2 AND p.action_time > o.action_time
)
SELECT c.product_id, any_value(i.product_name) AS product_name, count(DISTINCT c.user_id) AS clicked_users,
       count(DISTINCT o.user_id) AS ordered_users, count(DISTINCT p.user_id) AS paid_users
FROM touches c
LEFT JOIN ordered o USING (user_id, product_id)
LEFT JOIN paid p USING (user_id, product_id)
LEFT JOIN product_info i ON i.product_id = c.product_id
WHERE c.step = 0 AND c.product_id IS NOT NULL
GROUP BY c.product_id
