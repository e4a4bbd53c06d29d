WITH loads AS (
  SELECT i + 1 AS load, CASE WHEN i < 7 THEN make_timestamptz(2020 + i, 1, 1, 0, 0, 0, 'UTC') END AS before
  FROM range(8) t(i)),
loaded AS (
  SELECT * FROM (
    SELECT load, f.*, row_number() OVER (PARTITION BY load, customer_id ORDER BY landed_at DESC, landing_file DESC,
      first_name DESC NULLS LAST, last_name DESC NULLS LAST, email DESC NULLS LAST,
      city DESC NULLS LAST, state DESC NULLS LAST) AS pick
    FROM customer_feed f JOIN loads ON before IS NULL OR landed_at < before
    WHERE contains(email, '@')) WHERE pick = 1),
cased AS (
  SELECT load, customer_id, [array_to_string(list_transform(string_split(lower(v), ' '), lambda w: upper(w[1]) || w[2:]), ' ')
                             FOR v IN [first_name, last_name, city, state]] || [lower(email)] AS attributes
  FROM loaded),
merges AS (
  SELECT customer_id, row_number() OVER w AS merge, attributes IS DISTINCT FROM lag(attributes) OVER w AS changed
  FROM cased WINDOW w AS (PARTITION BY customer_id ORDER BY load))
SELECT customer_id, count(*) FILTER (merge > 1 AND changed) AS attribute_merges,
       count(*) FILTER (merge > 1 AND NOT changed) AS date_only_merges
FROM merges GROUP BY customer_id
