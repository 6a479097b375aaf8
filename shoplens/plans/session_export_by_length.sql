-- Sessions in three groups by number of steps, with the range of steps in each.
WITH sessions AS (
  SELECT session_id, count(*) AS steps FROM user_visit_action WHERE session_id IS NOT NULL GROUP BY session_id
),
grouped AS (SELECT CASE WHEN steps >= 4 THEN 0 WHEN steps >= 2 THEN 1 ELSE 2 END AS group_no, steps FROM sessions)
SELECT g.group_no, count(steps) AS session_count, min(steps) AS min_steps, max(steps) AS max_steps
FROM (VALUES (0), (1), (2)) g(group_no) LEFT JOIN grouped USING (group_no) GROUP BY g.group_no
