WITH order_values AS (
  SELECT total_amount AS x FROM order_feed WHERE total_amount IS NOT NULL AND NOT isnan(total_amount)),
order_sorted AS (
  SELECT x, row_number() OVER (ORDER BY x) AS rn, count(*) OVER () AS n FROM order_values),
order_cuts AS (
  SELECT max(CASE WHEN rn = ceil(0.33 * n) THEN x END) AS q33,
         max(CASE WHEN rn = ceil(0.66 * n) THEN x END) AS q66 FROM order_sorted),
silver_orders AS (
  SELECT o.order_id, o.customer_id, o.product_id, o.order_date, o.quantity, o.total_amount,
         o.sales_channel, o.landing_file, o.landed_at,
         CASE WHEN o.quantity IS NULL OR o.quantity = 0 OR o.total_amount IS NULL THEN NULL
              ELSE CASE WHEN o.total_amount / o.quantity IS NULL THEN NULL WHEN isnan(o.total_amount / o.quantity) OR isinf(o.total_amount / o.quantity) THEN o.total_amount / o.quantity ELSE round((o.total_amount / o.quantity)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END END AS unit_price,
         CAST(year(o.order_date) AS INTEGER) AS year,
         CAST(month(o.order_date) AS INTEGER) AS month,
         CAST(quarter(o.order_date) AS INTEGER) AS quarter,
         strftime(o.order_date, '%b') AS month_name,
         CASE WHEN o.total_amount < c.q33 THEN 'Low'
              WHEN o.total_amount < c.q66 THEN 'Medium' ELSE 'High' END AS order_category
  FROM order_feed o CROSS JOIN order_cuts c),
valid_customers AS (
  SELECT customer_id, first_name, last_name, email, city, state, landing_file, landed_at
  FROM customer_feed WHERE contains(email, '@')),
latest_customers AS (
  SELECT * EXCLUDE (pick) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY landed_at DESC, landing_file DESC,
      first_name DESC NULLS LAST, last_name DESC NULLS LAST, email DESC NULLS LAST,
      city DESC NULLS LAST, state DESC NULLS LAST) AS pick
    FROM valid_customers) WHERE pick = 1),
cased_customers AS (
  SELECT customer_id, array_to_string(list_transform(string_split(lower(first_name), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS first_name, array_to_string(list_transform(string_split(lower(last_name), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS last_name,
         lower(email) AS email, array_to_string(list_transform(string_split(lower(city), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS city, array_to_string(list_transform(string_split(lower(state), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS state
  FROM latest_customers),
silver_customers AS (
  SELECT customer_id, first_name, last_name, first_name || ' ' || last_name AS full_name, email,
         string_split(email, '@')[2] AS domains, city, state
  FROM cased_customers),
dim_customers AS (
  SELECT *, row_number() OVER (ORDER BY customer_id) AS DimCustomerKey,
         TIMESTAMPTZ '2026-07-01 00:00:00+00' AS create_date,
         TIMESTAMPTZ '2026-07-01 00:00:00+00' AS update_date
  FROM silver_customers),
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
current_products AS (
  SELECT product_id, product_name, brand, price, change_seq, valid_from
  FROM product_versions WHERE is_current),
dim_category AS (
  SELECT order_category, row_number() OVER (ORDER BY order_category) AS DimCategoryKey
  FROM (SELECT DISTINCT coalesce(order_category, '0') AS order_category FROM silver_orders)),
latest_orders AS (
  SELECT * EXCLUDE (pick) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY landed_at DESC, landing_file DESC,
      customer_id DESC NULLS LAST, product_id DESC NULLS LAST, order_date DESC NULLS LAST,
      quantity DESC NULLS LAST, total_amount DESC NULLS LAST, sales_channel DESC NULLS LAST) AS pick
    FROM silver_orders) WHERE pick = 1),
fact_orders AS (
  SELECT l.order_id, l.order_date, l.quantity, l.total_amount, l.sales_channel, l.landing_file,
         l.landed_at, l.unit_price, l.month_name, d.DimCustomerKey,
         p.product_id AS DimProductKey, k.DimCategoryKey
  FROM latest_orders l
  LEFT JOIN dim_customers d ON d.customer_id = l.customer_id
  LEFT JOIN current_products p ON p.product_id = l.product_id
  LEFT JOIN dim_category k ON k.order_category = coalesce(l.order_category, '0'))
SELECT p.brand, CAST(year(f.order_date) AS INTEGER) AS year, count(*) AS orders,
       CAST(coalesce(sum(f.quantity), 0) AS BIGINT) AS units, sum(f.total_amount) AS sales
FROM fact_orders f LEFT JOIN current_products p ON p.product_id = f.DimProductKey
GROUP BY ALL
