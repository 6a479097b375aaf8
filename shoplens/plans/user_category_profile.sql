-- Each user's clicks per category by day and over the last seven days.
WITH clicks AS (
  SELECT user_id, date, click_category_id AS category, count(*) AS n
  FROM user_visit_action WHERE user_id IS NOT NULL AND click_category_id IS NOT NULL GROUP BY ALL
),
days AS (SELECT user_id, date, map_from_entries(list((category, n))) AS day_clicks FROM clicks GROUP BY ALL),
weeks AS (
  SELECT d.user_id, d.date, c.category, CAST(sum(c.n) AS BIGINT) AS n
  FROM days d JOIN clicks c ON c.user_id = d.user_id AND c.date BETWEEN d.date - 6 AND d.date
  GROUP BY ALL
)
SELECT user_id, date, any_value(day_clicks) AS day_clicks, map_from_entries(list((category, n))) AS week_clicks
FROM weeks JOIN days USING (user_id, date) GROUP BY user_id, date
