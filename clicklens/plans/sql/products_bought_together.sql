SELECT a.product_id, b.product_id AS other_product_id, count(*) AS baskets, count(*) / any_value(n) AS share
FROM (SELECT *, count(*) OVER (PARTITION BY product_id) AS n
      FROM (SELECT DISTINCT session_id, unnest(pay_product_ids) AS product_id FROM valid_actions)) a
JOIN (SELECT DISTINCT session_id, unnest(pay_product_ids) AS product_id FROM valid_actions) b
  ON a.session_id = b.session_id AND a.product_id <> b.product_id
GROUP BY ALL
