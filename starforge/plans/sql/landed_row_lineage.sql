WITH valid_customers AS (
  SELECT customer_id, first_name, last_name, email, city, state, landing_file, landed_at
  FROM customer_feed WHERE contains(email, '@')),
latest_customers AS (
  SELECT * EXCLUDE (pick) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY landed_at DESC, landing_file DESC,
      first_name DESC NULLS LAST, last_name DESC NULLS LAST, email DESC NULLS LAST,
      city DESC NULLS LAST, state DESC NULLS LAST) AS pick
    FROM valid_customers) WHERE pick = 1),
product_checked AS (
  SELECT * FROM product_feed WHERE product_id IS NOT NULL AND product_name IS NOT NULL),
product_changes AS (
  SELECT * EXCLUDE (pick) FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, change_seq
                                 ORDER BY landed_at DESC, landing_file DESC) AS pick
    FROM product_checked) WHERE pick = 1),
product_lagged AS (
  SELECT *, row_number() OVER w AS r, lag(product_name) OVER w AS pn, lag(brand) OVER w AS pb,
         lag(price) OVER w AS pp
  FROM product_changes WINDOW w AS (PARTITION BY product_id ORDER BY updated_at, change_seq)),
product_opened AS (
  SELECT * FROM product_lagged
  WHERE r = 1 OR product_name IS DISTINCT FROM pn OR brand IS DISTINCT FROM pb
        OR price IS DISTINCT FROM pp),
fates AS (
  SELECT 'orders' AS dataset, landing_file, 0 AS rejected,
         row_number() OVER (PARTITION BY order_id ORDER BY landed_at DESC, landing_file DESC) = 1 AS stored
  FROM order_feed
  UNION ALL
  SELECT 'customers', landing_file, CAST(NOT coalesce(contains(email, '@'), false) AS INT), false FROM customer_feed
  UNION ALL
  SELECT 'products', landing_file, CAST(product_id IS NULL OR product_name IS NULL AS INT), false FROM product_feed
  UNION ALL
  SELECT 'regions', landing_file, 0, true FROM region_feed),
kept AS (
  SELECT dataset, landing_file, count(*) AS n FROM (
    SELECT dataset, landing_file FROM fates WHERE stored
    UNION ALL SELECT 'customers', landing_file FROM latest_customers
    UNION ALL SELECT 'products', landing_file FROM product_opened) GROUP BY ALL)
SELECT dataset, landing_file, count(*) AS rows, CAST(sum(rejected) AS BIGINT) AS rejected,
       coalesce(max(n), 0) AS stored, count(*) - CAST(sum(rejected) AS BIGINT) - coalesce(max(n), 0) AS superseded
FROM fates LEFT JOIN kept USING (dataset, landing_file) GROUP BY dataset, landing_file
