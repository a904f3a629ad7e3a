SELECT city_id, rank, c.product_id, clicks, product_name,
       CASE WHEN json_valid(extend_info)
             AND json_type(extend_info) = 'OBJECT'
             AND json_type(extend_info, '$.product_status') IN ('UBIGINT', 'BIGINT')
            THEN TRY_CAST(json_extract(extend_info, '$.product_status') AS INTEGER) END AS product_status
FROM (SELECT city_id, click_product_id AS product_id, count(*) AS clicks,
             CAST(row_number() OVER (PARTITION BY city_id ORDER BY count(*) DESC, click_product_id) AS INTEGER) AS rank
      FROM valid_actions WHERE city_id IS NOT NULL AND click_product_id IS NOT NULL
      GROUP BY city_id, click_product_id) c
LEFT JOIN product_info p ON c.product_id = p.product_id
WHERE rank <= 10
