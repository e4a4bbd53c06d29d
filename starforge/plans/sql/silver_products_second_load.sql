WITH first_run AS (
  SELECT * FROM product_feed WHERE landed_at < TIMESTAMPTZ '2023-01-01 00:00:00+00'),
price_values_a AS (
  SELECT price AS x FROM first_run WHERE price IS NOT NULL AND NOT isnan(price)),
price_sorted_a AS (
  SELECT x, row_number() OVER (ORDER BY x) AS rn, count(*) OVER () AS n FROM price_values_a),
price_cuts_a AS (
  SELECT max(CASE WHEN rn = ceil(0.33 * n) THEN x END) AS q33,
         max(CASE WHEN rn = ceil(0.66 * n) THEN x END) AS q66,
         max(CASE WHEN rn = ceil(0.75 * n) THEN x END) AS q75 FROM price_sorted_a),
latest_products_a AS (
  SELECT product_id, product_name, brand, price, updated_at, change_seq, landing_file, landed_at,
         discounted_price, price_category, is_expensive FROM (
    SELECT p.*, CASE WHEN p.price * 0.90 IS NULL THEN NULL WHEN isnan(p.price * 0.90) OR isinf(p.price * 0.90) THEN p.price * 0.90 ELSE round((p.price * 0.90)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END AS discounted_price,
           CASE WHEN p.price < c.q33 THEN 'Low' WHEN p.price < c.q66 THEN 'Medium'
                ELSE 'High' END AS price_category,
           CASE WHEN p.price >= c.q75 THEN 'Yes' WHEN c.q75 IS NULL AND isnan(p.price) THEN 'Yes'
                ELSE 'No' END AS is_expensive,
           row_number() OVER (PARTITION BY p.product_id
                              ORDER BY p.landed_at DESC, p.landing_file DESC, p.change_seq DESC) AS pick
    FROM first_run p CROSS JOIN price_cuts_a c WHERE p.product_id IS NOT NULL)
  WHERE pick = 1),
price_values_b AS (
  SELECT price AS x FROM product_feed WHERE price IS NOT NULL AND NOT isnan(price)),
price_sorted_b AS (
  SELECT x, row_number() OVER (ORDER BY x) AS rn, count(*) OVER () AS n FROM price_values_b),
price_cuts_b AS (
  SELECT max(CASE WHEN rn = ceil(0.33 * n) THEN x END) AS q33,
         max(CASE WHEN rn = ceil(0.66 * n) THEN x END) AS q66,
         max(CASE WHEN rn = ceil(0.75 * n) THEN x END) AS q75 FROM price_sorted_b),
latest_products_b AS (
  SELECT product_id, product_name, brand, price, updated_at, change_seq, landing_file, landed_at,
         discounted_price, price_category, is_expensive FROM (
    SELECT p.*, CASE WHEN p.price * 0.90 IS NULL THEN NULL WHEN isnan(p.price * 0.90) OR isinf(p.price * 0.90) THEN p.price * 0.90 ELSE round((p.price * 0.90)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END AS discounted_price,
           CASE WHEN p.price < c.q33 THEN 'Low' WHEN p.price < c.q66 THEN 'Medium'
                ELSE 'High' END AS price_category,
           CASE WHEN p.price >= c.q75 THEN 'Yes' WHEN c.q75 IS NULL AND isnan(p.price) THEN 'Yes'
                ELSE 'No' END AS is_expensive,
           row_number() OVER (PARTITION BY p.product_id
                              ORDER BY p.landed_at DESC, p.landing_file DESC, p.change_seq DESC) AS pick
    FROM product_feed p CROSS JOIN price_cuts_b c WHERE p.product_id IS NOT NULL)
  WHERE pick = 1)
SELECT * FROM latest_products_a
UNION ALL
SELECT * FROM latest_products_b
WHERE product_id NOT IN (SELECT product_id FROM latest_products_a)
