-- Item pairs sharing raters: n_ab / sqrt(n_a * n_b), both directions.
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
items AS (SELECT item_id, count(*) AS n, sum(pref * pref) AS q FROM prefs GROUP BY item_id)
SELECT p.item_a, p.item_b, p.n_ab / sqrt(CAST(ia.n AS DOUBLE) * ib.n) AS similarity
FROM pairs p JOIN items ia ON ia.item_id = p.item_a JOIN items ib ON ib.item_id = p.item_b
