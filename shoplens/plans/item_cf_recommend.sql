-- Top 30 unrated items per user by item-based CF scores with cosine similarity.
WITH prefs AS (
  SELECT user_id, item_id, max(rating) AS pref FROM ratings
  WHERE item_id IS NOT NULL AND rating IS NOT NULL GROUP BY user_id, item_id
),
pairs AS (
  SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS n_ab, sum(a.pref * b.pref) AS dot,
         sum((a.pref - b.pref) * (a.pref - b.pref)) AS sq
  FROM prefs a JOIN prefs b ON a.user_id = b.user_id AND a.item_id <> b.item_id
  GROUP BY a.item_id, b.item_id
),
items AS (SELECT item_id, count(*) AS n, sum(pref * pref) AS q FROM prefs GROUP BY item_id),
sims AS (
  SELECT p.item_a, p.item_b, p.dot / sqrt(ia.q * ib.q) AS similarity
  FROM pairs p JOIN items ia ON ia.item_id = p.item_a JOIN items ib ON ib.item_id = p.item_b
),
scores AS (
  SELECT p.user_id, s.item_b AS item_id, sum(p.pref * s.similarity) AS score
  FROM prefs p JOIN sims s ON s.item_a = p.item_id
  GROUP BY p.user_id, s.item_b
),
unrated AS (
  SELECT * FROM scores sc
  WHERE NOT EXISTS (SELECT 1 FROM prefs p WHERE p.user_id = sc.user_id AND p.item_id = sc.item_id)
),
keyed AS (
  SELECT *, floor(log10(abs(score))) AS e FROM unrated
)
SELECT user_id, rank, item_id, score FROM (
  SELECT user_id, item_id, score,
         CAST(row_number() OVER (PARTITION BY user_id ORDER BY e DESC, round(score / pow(10.0, e), 11) DESC, item_id) AS INTEGER) AS rank
  FROM keyed)
WHERE rank <= 30
