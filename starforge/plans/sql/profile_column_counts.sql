SELECT 'orders' AS dataset, 'order_id' AS column_name, count(*) AS rows, count(order_id) AS non_null FROM order_feed
UNION ALL
SELECT 'orders' AS dataset, 'customer_id' AS column_name, count(*) AS rows, count(customer_id) AS non_null FROM order_feed
UNION ALL
SELECT 'orders' AS dataset, 'product_id' AS column_name, count(*) AS rows, count(product_id) AS non_null FROM order_feed
UNION ALL
SELECT 'orders' AS dataset, 'order_date' AS column_name, count(*) AS rows, count(order_date) AS non_null FROM order_feed
UNION ALL
SELECT 'orders' AS dataset, 'quantity' AS column_name, count(*) AS rows, count(quantity) AS non_null FROM order_feed
UNION ALL
SELECT 'orders' AS dataset, 'total_amount' AS column_name, count(*) AS rows, count(total_amount) AS non_null FROM order_feed
UNION ALL
SELECT 'orders' AS dataset, 'sales_channel' AS column_name, count(*) AS rows, count(sales_channel) AS non_null FROM order_feed
UNION ALL
SELECT 'orders' AS dataset, 'landing_file' AS column_name, count(*) AS rows, count(landing_file) AS non_null FROM order_feed
UNION ALL
SELECT 'orders' AS dataset, 'landed_at' AS column_name, count(*) AS rows, count(landed_at) AS non_null FROM order_feed
UNION ALL
SELECT 'customers' AS dataset, 'customer_id' AS column_name, count(*) AS rows, count(customer_id) AS non_null FROM customer_feed
UNION ALL
SELECT 'customers' AS dataset, 'first_name' AS column_name, count(*) AS rows, count(first_name) AS non_null FROM customer_feed
UNION ALL
SELECT 'customers' AS dataset, 'last_name' AS column_name, count(*) AS rows, count(last_name) AS non_null FROM customer_feed
UNION ALL
SELECT 'customers' AS dataset, 'email' AS column_name, count(*) AS rows, count(email) AS non_null FROM customer_feed
UNION ALL
SELECT 'customers' AS dataset, 'city' AS column_name, count(*) AS rows, count(city) AS non_null FROM customer_feed
UNION ALL
SELECT 'customers' AS dataset, 'state' AS column_name, count(*) AS rows, count(state) AS non_null FROM customer_feed
UNION ALL
SELECT 'customers' AS dataset, 'landing_file' AS column_name, count(*) AS rows, count(landing_file) AS non_null FROM customer_feed
UNION ALL
SELECT 'customers' AS dataset, 'landed_at' AS column_name, count(*) AS rows, count(landed_at) AS non_null FROM customer_feed
UNION ALL
SELECT 'products' AS dataset, 'product_id' AS column_name, count(*) AS rows, count(product_id) AS non_null FROM product_feed
UNION ALL
SELECT 'products' AS dataset, 'product_name' AS column_name, count(*) AS rows, count(product_name) AS non_null FROM product_feed
UNION ALL
SELECT 'products' AS dataset, 'brand' AS column_name, count(*) AS rows, count(brand) AS non_null FROM product_feed
UNION ALL
SELECT 'products' AS dataset, 'price' AS column_name, count(*) AS rows, count(price) AS non_null FROM product_feed
UNION ALL
SELECT 'products' AS dataset, 'updated_at' AS column_name, count(*) AS rows, count(updated_at) AS non_null FROM product_feed
UNION ALL
SELECT 'products' AS dataset, 'change_seq' AS column_name, count(*) AS rows, count(change_seq) AS non_null FROM product_feed
UNION ALL
SELECT 'products' AS dataset, 'landing_file' AS column_name, count(*) AS rows, count(landing_file) AS non_null FROM product_feed
UNION ALL
SELECT 'products' AS dataset, 'landed_at' AS column_name, count(*) AS rows, count(landed_at) AS non_null FROM product_feed
UNION ALL
SELECT 'regions' AS dataset, 'region_id' AS column_name, count(*) AS rows, count(region_id) AS non_null FROM region_feed
UNION ALL
SELECT 'regions' AS dataset, 'region' AS column_name, count(*) AS rows, count(region) AS non_null FROM region_feed
UNION ALL
SELECT 'regions' AS dataset, 'landing_file' AS column_name, count(*) AS rows, count(landing_file) AS non_null FROM region_feed
UNION ALL
SELECT 'regions' AS dataset, 'landed_at' AS column_name, count(*) AS rows, count(landed_at) AS non_null FROM region_feed
