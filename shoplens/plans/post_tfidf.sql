-- TF-IDF weight of every cleaned term of every post.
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
)
SELECT * FROM w
