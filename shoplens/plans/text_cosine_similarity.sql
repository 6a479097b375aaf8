-- Cosine of every post with the first post (smallest path) of its group.
WITH p_r AS (
  SELECT path, unnest(parts) AS tok, unnest(range(len(parts))) AS raw_pos
  FROM (SELECT path, regexp_split_to_array(text, '[^A-Za-z0-9_]+') AS parts FROM posts)
),
p_raw AS (SELECT path, raw_pos, lower(tok) AS token FROM p_r WHERE tok <> ''),
p_cand AS (
  SELECT * FROM p_raw
  WHERE NOT regexp_matches(token, '[0-9]') AND token NOT IN ('the', 'a', 'an', 'of', 'or', 'in', 'for', 'by', 'on', 'but', 'is', 'not', 'with', 'as', 'was', 'if', 'they', 'are', 'this', 'and', 'it', 'have', 'from', 'at', 'my', 'be', 'that', 'to') AND length(token) >= 2
),
p_once AS (SELECT token FROM p_cand GROUP BY token HAVING count(*) = 1),
kept AS (SELECT * FROM p_cand WHERE token NOT IN (SELECT token FROM p_once)),
tf AS (SELECT path, token AS term, count(*) AS tf FROM kept GROUP BY path, token),
dfs AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
w AS (
  SELECT tf.path, tf.term, tf.tf, tf.tf * ln(((SELECT count(*) FROM posts) + 1) / (dfs.df + 1)) AS weight
  FROM tf JOIN dfs USING (term)
),
g AS (SELECT path, string_split(path, '/')[-2] AS grp FROM posts),
firsts AS (SELECT grp, min(path) AS path_a FROM g GROUP BY grp),
pairs AS (SELECT f.path_a, g.path AS path_b FROM g JOIN firsts f USING (grp) WHERE g.path <> f.path_a),
norms AS (SELECT path, sqrt(sum(weight * weight)) AS norm FROM w GROUP BY path),
dots AS (
  SELECT pr.path_a, pr.path_b, sum(wa.weight * wb.weight) AS dot
  FROM pairs pr JOIN w wb ON wb.path = pr.path_b JOIN w wa ON wa.path = pr.path_a AND wa.term = wb.term
  GROUP BY pr.path_a, pr.path_b
)
SELECT pr.path_a, pr.path_b,
       CASE WHEN na.norm * nb.norm > 0 THEN coalesce(d.dot, 0.0) / (na.norm * nb.norm) END AS cosine
FROM pairs pr LEFT JOIN dots d USING (path_a, path_b)
LEFT JOIN norms na ON na.path = pr.path_a LEFT JOIN norms nb ON nb.path = pr.path_b
