SELECT 'orders' AS dataset, 'quantity' AS column_name, count(quantity) AS n, avg(quantity::DOUBLE) AS mean,
       stddev_samp(quantity::DOUBLE) AS stddev, min(quantity::DOUBLE) AS min_value, max(quantity::DOUBLE) AS max_value
FROM order_feed
UNION ALL
SELECT 'orders' AS dataset, 'total_amount' AS column_name, count(total_amount) AS n, avg(total_amount::DOUBLE) AS mean,
       stddev_samp(total_amount::DOUBLE) AS stddev, min(total_amount::DOUBLE) AS min_value, max(total_amount::DOUBLE) AS max_value
FROM order_feed
UNION ALL
SELECT 'products' AS dataset, 'price' AS column_name, count(price) AS n, avg(price::DOUBLE) AS mean,
       stddev_samp(price::DOUBLE) AS stddev, min(price::DOUBLE) AS min_value, max(price::DOUBLE) AS max_value
FROM product_feed
