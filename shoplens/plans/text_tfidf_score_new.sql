-- Posts of the alphabetically first group weighed with document frequencies of all other posts.
WITH grp AS (SELECT min(string_split(path, '/')[-2]) AS g FROM posts),
fit_docs AS (SELECT * FROM posts WHERE string_split(path, '/')[-2] <> (SELECT g FROM grp)),
new_docs AS (SELECT * FROM posts WHERE string_split(path, '/')[-2] = (SELECT g FROM grp)),
f_r AS (
  SELECT path, unnest(parts) AS tok, unnest(range(len(parts))) AS raw_pos
  FROM (SELECT path, regexp_split_to_array(text, '[^A-Za-z0-9_]+') AS parts FROM fit_docs)
),
f_raw AS (SELECT path, raw_pos, lower(tok) AS token FROM f_r WHERE tok <> ''),
f_cand AS (
  SELECT * FROM f_raw
  WHERE NOT regexp_matches(token, '[0-9]') AND token NOT IN ('the', 'a', 'an', 'of', 'or', 'in', 'for', 'by', 'on', 'but', 'is', 'not', 'with', 'as', 'was', 'if', 'they', 'are', 'this', 'and', 'it', 'have', 'from', 'at', 'my', 'be', 'that', 'to') AND length(token) >= 2
),
n_r AS (
  SELECT path, unnest(parts) AS tok, unnest(range(len(parts))) AS raw_pos
  FROM (SELECT path, regexp_split_to_array(text, '[^A-Za-z0-9_]+') AS parts FROM new_docs)
),
n_raw AS (SELECT path, raw_pos, lower(tok) AS token FROM n_r WHERE tok <> ''),
n_cand AS (
  SELECT * FROM n_raw
  WHERE NOT regexp_matches(token, '[0-9]') AND token NOT IN ('the', 'a', 'an', 'of', 'or', 'in', 'for', 'by', 'on', 'but', 'is', 'not', 'with', 'as', 'was', 'if', 'they', 'are', 'this', 'and', 'it', 'have', 'from', 'at', 'my', 'be', 'that', 'to') AND length(token) >= 2
),
f_once AS (SELECT token FROM f_cand GROUP BY token HAVING count(*) = 1),
f_kept AS (SELECT * FROM f_cand WHERE token NOT IN (SELECT token FROM f_once)),
n_kept AS (SELECT * FROM n_cand WHERE token NOT IN (SELECT token FROM f_once)),
f_df AS (SELECT token AS term, count(DISTINCT path) AS df FROM f_kept GROUP BY token),
n_tf AS (SELECT path, token AS term, count(*) AS tf FROM n_kept GROUP BY path, token)
SELECT n.path, n.term, n.tf, n.tf * ln(((SELECT count(*) FROM fit_docs) + 1) / (coalesce(d.df, 0) + 1)) AS weight
FROM n_tf n LEFT JOIN f_df d USING (term)
