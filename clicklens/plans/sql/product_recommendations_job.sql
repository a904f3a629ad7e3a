WITH bought AS (SELECT DISTINCT user_id, unnest(pay_product_ids) AS product_id FROM valid_actions),
alike AS (
  SELECT a.user_id, b.user_id AS other_id, count(*) AS shared
  FROM bought a JOIN bought b ON a.product_id = b.product_id AND a.user_id <> b.user_id
  GROUP BY ALL
),
strengths AS (
  SELECT a.user_id, b.product_id, CAST(sum(shared) AS BIGINT) AS strength
  FROM alike a JOIN bought b ON a.other_id = b.user_id
  WHERE (a.user_id, b.product_id) NOT IN (SELECT (user_id, product_id) FROM bought)
  GROUP BY ALL
),
scored AS (
  SELECT s.*, CAST(strength AS DOUBLE) * strength / buyers AS score
  FROM strengths s JOIN (SELECT product_id, count(*) AS buyers FROM bought GROUP BY product_id) USING (product_id)
)
SELECT user_id, rank, r.product_id, product_name, strength, score
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, product_id) AS INTEGER) AS rank FROM scored) r
LEFT JOIN product_info i ON i.product_id = r.product_id
WHERE rank <= 10
