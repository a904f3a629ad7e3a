SELECT category_id,
       count(*) FILTER (WHERE kind = 0) AS click_count,
       count(*) FILTER (WHERE kind = 1) AS order_count,
       count(*) FILTER (WHERE kind = 2) AS pay_count
FROM (
  SELECT click_category_id AS category_id, 0 AS kind FROM valid_actions
  WHERE click_category_id IS NOT NULL AND click_product_id IS NOT NULL
  UNION ALL
  SELECT unnest(order_category_ids), 1 FROM valid_actions WHERE order_category_ids IS NOT NULL
  UNION ALL
  SELECT unnest(pay_category_ids), 2 FROM valid_actions WHERE pay_category_ids IS NOT NULL
)
GROUP BY category_id
