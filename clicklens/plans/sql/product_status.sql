SELECT product_id,
       CASE WHEN json_valid(extend_info)
             AND json_type(extend_info) = 'OBJECT'
             AND json_type(extend_info, '$.product_status') IN ('UBIGINT', 'BIGINT')
            THEN TRY_CAST(json_extract(extend_info, '$.product_status') AS INTEGER) END AS product_status
FROM product_info
