SELECT customer_id, first_name, last_name, email, city, state, landing_file, landed_at
FROM customer_feed WHERE email IS NULL OR NOT contains(email, '@')
