WITH valid_customers_a AS (
  SELECT customer_id, first_name, last_name, email, city, state, landing_file, landed_at
  FROM customer_feed WHERE contains(email, '@') AND landed_at < TIMESTAMPTZ '2022-01-01 00:00:00+00'),
latest_customers_a AS (
  SELECT * EXCLUDE (pick) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY landed_at DESC, landing_file DESC,
      first_name DESC NULLS LAST, last_name DESC NULLS LAST, email DESC NULLS LAST,
      city DESC NULLS LAST, state DESC NULLS LAST) AS pick
    FROM valid_customers_a) WHERE pick = 1),
cased_customers_a AS (
  SELECT customer_id, array_to_string(list_transform(string_split(lower(first_name), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS first_name, array_to_string(list_transform(string_split(lower(last_name), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS last_name,
         lower(email) AS email, array_to_string(list_transform(string_split(lower(city), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS city, array_to_string(list_transform(string_split(lower(state), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS state
  FROM latest_customers_a),
silver_customers_a AS (
  SELECT customer_id, first_name, last_name, first_name || ' ' || last_name AS full_name, email,
         string_split(email, '@')[2] AS domains, city, state
  FROM cased_customers_a),
valid_customers_b AS (
  SELECT customer_id, first_name, last_name, email, city, state, landing_file, landed_at
  FROM customer_feed WHERE contains(email, '@') AND TRUE),
latest_customers_b AS (
  SELECT * EXCLUDE (pick) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY landed_at DESC, landing_file DESC,
      first_name DESC NULLS LAST, last_name DESC NULLS LAST, email DESC NULLS LAST,
      city DESC NULLS LAST, state DESC NULLS LAST) AS pick
    FROM valid_customers_b) WHERE pick = 1),
cased_customers_b AS (
  SELECT customer_id, array_to_string(list_transform(string_split(lower(first_name), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS first_name, array_to_string(list_transform(string_split(lower(last_name), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS last_name,
         lower(email) AS email, array_to_string(list_transform(string_split(lower(city), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS city, array_to_string(list_transform(string_split(lower(state), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS state
  FROM latest_customers_b),
silver_customers_b AS (
  SELECT customer_id, first_name, last_name, first_name || ' ' || last_name AS full_name, email,
         string_split(email, '@')[2] AS domains, city, state
  FROM cased_customers_b),
run1 AS (
  SELECT *, row_number() OVER (ORDER BY customer_id) AS DimCustomerKey
  FROM silver_customers_a),
fresh AS (
  SELECT b.*, (SELECT coalesce(max(DimCustomerKey), 0) FROM run1)
              + row_number() OVER (ORDER BY b.customer_id) AS DimCustomerKey
  FROM silver_customers_b b WHERE b.customer_id NOT IN (SELECT customer_id FROM run1))
SELECT b.*, r.DimCustomerKey, TIMESTAMPTZ '2026-07-01 00:00:00+00' AS create_date,
       TIMESTAMPTZ '2026-07-02 00:00:00+00' AS update_date
FROM silver_customers_b b JOIN run1 r ON r.customer_id = b.customer_id
UNION ALL
SELECT *, TIMESTAMPTZ '2026-07-02 00:00:00+00', TIMESTAMPTZ '2026-07-02 00:00:00+00' FROM fresh
UNION ALL
SELECT r.* EXCLUDE (DimCustomerKey), r.DimCustomerKey, TIMESTAMPTZ '2026-07-01 00:00:00+00',
       TIMESTAMPTZ '2026-07-01 00:00:00+00'
FROM run1 r WHERE r.customer_id NOT IN (SELECT customer_id FROM silver_customers_b)
