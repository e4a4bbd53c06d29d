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
  FROM customer_opened WINDOW w AS (PARTITION BY customer_id ORDER BY landed_at))
SELECT * FROM customer_versions
