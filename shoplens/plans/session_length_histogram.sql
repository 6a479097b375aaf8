-- Sessions per visit-length and step-length bucket over all actions.
WITH s AS (
  SELECT session_id,
         CAST(epoch(max(action_time)) - epoch(min(action_time)) AS BIGINT) AS v,
         count(*) AS n
  FROM user_visit_action WHERE session_id IS NOT NULL GROUP BY session_id
),
b(kind, bucket, lo, hi, ord) AS (VALUES
  ('visit', '1s_3s', 1, 3, 1), ('visit', '4s_6s', 4, 6, 2), ('visit', '7s_9s', 7, 9, 3),
  ('visit', '10s_30s', 10, 30, 4), ('visit', '30s_60s', 31, 60, 5), ('visit', '1m_3m', 61, 180, 6),
  ('visit', '3m_10m', 181, 600, 7), ('visit', '10m_30m', 601, 1800, 8),
  ('visit', '30m', 1801, 9223372036854775807, 9),
  ('step', '1_3', 1, 3, 10), ('step', '4_6', 4, 6, 11), ('step', '7_9', 7, 9, 12),
  ('step', '10_30', 10, 30, 13), ('step', '30_60', 31, 60, 14),
  ('step', '60', 61, 9223372036854775807, 15))
SELECT b.kind, b.bucket,
       CAST(count(s.session_id) AS BIGINT) AS session_count
FROM b LEFT JOIN s
  ON (b.kind = 'visit' AND s.v BETWEEN b.lo AND b.hi) OR (b.kind = 'step' AND s.n BETWEEN b.lo AND b.hi)
GROUP BY b.kind, b.bucket, b.ord
