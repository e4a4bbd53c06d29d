SELECT 'rule1' AS rule, 'product_id IS NOT NULL' AS expression,
       count(*) FILTER (WHERE product_id IS NULL) AS failed_rows FROM product_feed
UNION ALL
SELECT 'rule2', 'product_name IS NOT NULL', count(*) FILTER (WHERE product_name IS NULL) FROM product_feed
