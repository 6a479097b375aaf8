-- User rows that break a rule, with the rules' names in order.
WITH checked AS (
  SELECT user_id, username, concat_ws(', ',
    CASE WHEN user_id IS NULL THEN 'no id' END,
    CASE WHEN user_id IS NOT NULL AND count(*) OVER (PARTITION BY user_id) > 1 THEN 'repeated id' END,
    CASE WHEN age IS NULL OR age < 1 OR age > 120 THEN 'age' END,
    CASE WHEN professional IS NULL OR NOT regexp_full_match(professional, '[a-z]+( [a-z]+)*') THEN 'profession' END,
    CASE WHEN city IS NULL OR city NOT IN (SELECT city_name FROM city_info WHERE city_name IS NOT NULL) THEN 'city' END,
    CASE WHEN sex IS NULL OR sex NOT IN ('male', 'female') THEN 'sex' END) AS faults
  FROM user_info
)
SELECT user_id, username, faults FROM checked WHERE faults <> ''
