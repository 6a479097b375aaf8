-- Sessions with at least so many actions, counted by comparing every length with every session of the day.
WITH sessions AS (
  SELECT CAST(min(action_time) AS DATE) AS date, count(*) AS actions FROM user_visit_action
  WHERE session_id IS NOT NULL AND action_time IS NOT NULL GROUP BY session_id
),
lengths AS (SELECT DISTINCT date, actions FROM sessions)
SELECT l.date, l.actions, count(*) FILTER (s.actions = l.actions) AS ended,
       count(*) FILTER (s.actions >= l.actions) AS reached,
       count(*) FILTER (s.actions >= l.actions) / count(*) AS share
FROM lengths l JOIN sessions s ON s.date = l.date GROUP BY l.date, l.actions
