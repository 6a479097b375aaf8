-- Held-out posts with the news group that multinomial naive Bayes over TF-IDF weights gives them.
WITH split AS (
  SELECT path, text, string_split(path, '/')[-2] AS grp,
         CAST('0x' || substr(md5('1234:' || path), 1, 8) AS BIGINT) / 4294967296 < 0.3 AS held_out
  FROM posts
),
tokens AS (
  SELECT path, grp, held_out, lower(tok) AS token
  FROM (SELECT path, grp, held_out, unnest(regexp_split_to_array(text, '[^A-Za-z0-9_]+')) AS tok FROM split)
  WHERE tok <> ''
),
kept AS (
  SELECT * FROM tokens
  WHERE NOT regexp_matches(token, '[0-9]') AND token NOT IN ('the', 'a', 'an', 'of', 'or', 'in', 'for', 'by', 'on', 'but', 'is', 'not', 'with', 'as', 'was', 'if', 'they', 'are', 'this', 'and', 'it', 'have', 'from', 'at', 'my', 'be', 'that', 'to') AND length(token) >= 2
),
vocabulary AS (
  SELECT token AS term, count(DISTINCT path) AS df FROM kept WHERE NOT held_out GROUP BY token HAVING count(*) > 1
),
weights AS (
  SELECT path, grp, held_out, term,
         count(*) * ln(((SELECT count(*) FROM split WHERE NOT held_out) + 1) / (any_value(df) + 1)) AS weight
  FROM kept JOIN vocabulary ON term = token GROUP BY path, grp, held_out, term
),
by_term AS (SELECT grp, term, sum(weight) AS w FROM weights WHERE NOT held_out GROUP BY grp, term),
groups AS (
  SELECT grp, ln((n + 1) / (sum(n) OVER () + count(*) OVER ())) AS prior, coalesce(total, 0) AS total
  FROM (SELECT grp, count(*) AS n FROM split WHERE NOT held_out GROUP BY grp)
  LEFT JOIN (SELECT grp, sum(w) AS total FROM by_term GROUP BY grp) USING (grp)
),
scores AS (
  SELECT p.path, p.grp AS actual_group, g.grp AS candidate,
         any_value(g.prior) + coalesce(sum(x.weight * ln((coalesce(t.w, 0) + 1) / (g.total + (SELECT count(*) FROM vocabulary)))), 0) AS score
  FROM split p JOIN groups g ON p.held_out
  LEFT JOIN weights x ON x.path = p.path
  LEFT JOIN by_term t ON t.term = x.term AND t.grp = g.grp
  GROUP BY p.path, p.grp, g.grp
),
best AS (SELECT *, max(score) OVER (PARTITION BY path) AS top FROM scores)
SELECT path, actual_group, min(candidate) AS predicted_group
FROM best WHERE score >= top - 1e-9 * abs(top) GROUP BY path, actual_group
