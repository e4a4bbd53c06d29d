SELECT 'orders' AS dataset, landing_file, max(landed_at) AS landed_at, sum(n)::BIGINT AS rows,
       count(*) AS distinct_rows, coalesce(sum(n) FILTER (WHERE order_id IS NULL), 0)::BIGINT AS null_key_rows
FROM (SELECT order_id, customer_id, product_id, order_date, quantity, total_amount, sales_channel, landing_file, landed_at, count(*) AS n FROM order_feed GROUP BY ALL) GROUP BY landing_file
UNION ALL
SELECT 'customers' AS dataset, landing_file, max(landed_at) AS landed_at, sum(n)::BIGINT AS rows,
       count(*) AS distinct_rows, coalesce(sum(n) FILTER (WHERE customer_id IS NULL), 0)::BIGINT AS null_key_rows
FROM (SELECT customer_id, first_name, last_name, email, city, state, landing_file, landed_at, count(*) AS n FROM customer_feed GROUP BY ALL) GROUP BY landing_file
UNION ALL
SELECT 'products' AS dataset, landing_file, max(landed_at) AS landed_at, sum(n)::BIGINT AS rows,
       count(*) AS distinct_rows, coalesce(sum(n) FILTER (WHERE product_id IS NULL), 0)::BIGINT AS null_key_rows
FROM (SELECT product_id, product_name, brand, price, updated_at, change_seq, landing_file, landed_at, count(*) AS n FROM product_feed GROUP BY ALL) GROUP BY landing_file
UNION ALL
SELECT 'regions' AS dataset, landing_file, max(landed_at) AS landed_at, sum(n)::BIGINT AS rows,
       count(*) AS distinct_rows, coalesce(sum(n) FILTER (WHERE region_id IS NULL), 0)::BIGINT AS null_key_rows
FROM (SELECT region_id, region, landing_file, landed_at, count(*) AS n FROM region_feed GROUP BY ALL) GROUP BY landing_file
