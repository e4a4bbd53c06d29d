WITH price_values AS (
  SELECT price AS x FROM product_feed WHERE price IS NOT NULL AND NOT isnan(price)),
price_sorted AS (
  SELECT x, row_number() OVER (ORDER BY x) AS rn, count(*) OVER () AS n FROM price_values),
price_cuts AS (
  SELECT max(CASE WHEN rn = ceil(0.33 * n) THEN x END) AS q33,
         max(CASE WHEN rn = ceil(0.66 * n) THEN x END) AS q66,
         max(CASE WHEN rn = ceil(0.75 * n) THEN x END) AS q75 FROM price_sorted),
banded_products AS (
  SELECT p.*, CASE WHEN p.price * 0.90 IS NULL THEN NULL WHEN isnan(p.price * 0.90) OR isinf(p.price * 0.90) THEN p.price * 0.90 ELSE round((p.price * 0.90)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END AS discounted_price,
         CASE WHEN p.price < c.q33 THEN 'Low' WHEN p.price < c.q66 THEN 'Medium'
              ELSE 'High' END AS price_category,
         CASE WHEN p.price >= c.q75 THEN 'Yes' WHEN c.q75 IS NULL AND isnan(p.price) THEN 'Yes'
              ELSE 'No' END AS is_expensive
  FROM product_feed p CROSS JOIN price_cuts c)
SELECT product_id, change_seq, price, discounted_price, price_category, is_expensive
FROM banded_products
