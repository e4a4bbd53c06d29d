SELECT product_id, product_name, brand, price, updated_at, change_seq, landing_file, landed_at,
       concat_ws(',', CASE WHEN product_id IS NULL THEN 'rule1' END,
                      CASE WHEN product_name IS NULL THEN 'rule2' END) AS failed_rules
FROM product_feed WHERE product_id IS NULL OR product_name IS NULL
