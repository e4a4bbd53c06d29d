WITH customer_cleaned AS (
  SELECT customer_id, array_to_string(list_transform(string_split(lower(first_name), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS first_name, array_to_string(list_transform(string_split(lower(last_name), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS last_name,
         lower(email) AS email, array_to_string(list_transform(string_split(lower(city), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS city, array_to_string(list_transform(string_split(lower(state), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS state, landing_file, landed_at
  FROM customer_feed WHERE contains(email, '@')),
customer_arrivals AS (
  SELECT * EXCLUDE (pick) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id, landed_at ORDER BY landing_file DESC,
      first_name DESC NULLS LAST, last_name DESC NULLS LAST, email DESC NULLS LAST,
      city DESC NULLS LAST, state DESC NULLS LAST) AS pick
    FROM customer_cleaned) WHERE pick = 1),
customer_lagged AS (
  SELECT *, row_number() OVER w AS r, lag(first_name) OVER w AS p1, lag(last_name) OVER w AS p2,
         lag(email) OVER w AS p3, lag(city) OVER w AS p4, lag(state) OVER w AS p5
  FROM customer_arrivals WINDOW w AS (PARTITION BY customer_id ORDER BY landed_at)),
customer_opened AS (
  SELECT * FROM customer_lagged
  WHERE r = 1 OR first_name IS DISTINCT FROM p1 OR last_name IS DISTINCT FROM p2
        OR email IS DISTINCT FROM p3 OR city IS DISTINCT FROM p4 OR state IS DISTINCT FROM p5),
customer_versions AS (
  SELECT customer_id, first_name, last_name, email, city, state, landed_at AS valid_from,
         lead(landed_at) OVER w AS valid_to, lead(landed_at) OVER w IS NULL AS is_current
  FROM customer_opened WINDOW w AS (PARTITION BY customer_id ORDER BY landed_at)),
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
product_versions AS (
  SELECT product_id, product_name, brand, price, change_seq, updated_at AS valid_from,
         lead(updated_at) OVER w AS valid_to,
         lead(updated_at) OVER w IS NULL AND row_number() OVER w = count(*) OVER (PARTITION BY product_id) AS is_current
  FROM product_opened WINDOW w AS (PARTITION BY product_id ORDER BY updated_at, change_seq)),
customer_pairs AS (
  SELECT customer_id, valid_from, unnest([
      {'a': 'first_name', 'o': lag(first_name) OVER w, 'n': first_name},
      {'a': 'last_name', 'o': lag(last_name) OVER w, 'n': last_name},
      {'a': 'email', 'o': lag(email) OVER w, 'n': email},
      {'a': 'city', 'o': lag(city) OVER w, 'n': city},
      {'a': 'state', 'o': lag(state) OVER w, 'n': state}]) AS c,
    row_number() OVER w AS version
  FROM customer_versions WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from)),
product_pairs AS (
  SELECT *, lag(product_name) OVER w AS old_name, lag(brand) OVER w AS old_brand,
         lag(price) OVER w AS before_price, row_number() OVER w AS version
  FROM product_versions WINDOW w AS (PARTITION BY product_id ORDER BY valid_from, change_seq))
SELECT 'customers' AS dataset, customer_id AS record_id, valid_from AS changed_at,
       CAST(NULL AS BIGINT) AS change_seq, c.a AS attribute, c.o AS old_value, c.n AS new_value,
       CAST(NULL AS DOUBLE) AS old_price, CAST(NULL AS DOUBLE) AS new_price
FROM customer_pairs WHERE version > 1 AND c.o IS DISTINCT FROM c.n
UNION ALL
SELECT 'products', product_id, valid_from, change_seq, 'product_name', old_name, product_name, NULL, NULL
FROM product_pairs WHERE version > 1 AND old_name IS DISTINCT FROM product_name
UNION ALL
SELECT 'products', product_id, valid_from, change_seq, 'brand', old_brand, brand, NULL, NULL
FROM product_pairs WHERE version > 1 AND old_brand IS DISTINCT FROM brand
UNION ALL
SELECT 'products', product_id, valid_from, change_seq, 'price', NULL, NULL, before_price, price
FROM product_pairs WHERE version > 1 AND before_price IS DISTINCT FROM price
