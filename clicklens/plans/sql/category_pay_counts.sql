SELECT category_id, count(*) AS pay_count
FROM (SELECT unnest(pay_category_ids) AS category_id FROM valid_actions WHERE len(pay_category_ids) > 0)
GROUP BY category_id
