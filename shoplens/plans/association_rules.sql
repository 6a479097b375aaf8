-- Rules 'these categories, then that one' from the frequent sets, confidence at least 0.6.
WITH RECURSIVE baskets AS (
  SELECT session_id, list_distinct(list(c)) AS items FROM (
    SELECT session_id,
           TRY_CAST(trim(e) AS BIGINT) AS c
    FROM (SELECT session_id, unnest(string_split(order_category_ids, ',')) AS e
          FROM user_visit_action WHERE session_id IS NOT NULL AND order_category_ids IS NOT NULL)
    WHERE trim(e) <> '' AND regexp_full_match(trim(e), '[+-]?[0-9]+')
  ) GROUP BY session_id
),
n_baskets AS (
  SELECT count(DISTINCT session_id) AS n FROM user_visit_action
  WHERE session_id IS NOT NULL AND order_category_ids IS NOT NULL
),
need AS (SELECT CAST(ceil(0.01 * n) AS BIGINT) AS k FROM n_baskets),
singles AS (
  SELECT i, count(*) AS freq FROM (SELECT unnest(items) AS i FROM baskets) GROUP BY i
  HAVING count(*) >= (SELECT k FROM need)
),
sets(items, freq) AS (
  SELECT [i], freq FROM singles
  UNION ALL
  SELECT cand.items, cand.freq FROM (
    SELECT list_append(s.items, x.i) AS items,
           (SELECT count(*) FROM baskets b WHERE list_has_all(b.items, list_append(s.items, x.i))) AS freq
    FROM sets s JOIN singles x ON x.i > s.items[len(s.items)]
  ) cand
  WHERE cand.freq >= (SELECT k FROM need)
),
rules AS (
  SELECT list_sort(list_filter(s.items, lambda x: x <> c.c)) AS antecedent, [c.c] AS consequent,
         s.freq AS freq_s, c.c AS cons
  FROM sets s, (SELECT s2.items AS items, unnest(s2.items) AS c FROM sets s2 WHERE len(s2.items) >= 2) c
  WHERE c.items = s.items
),
scored AS (
  SELECT r.antecedent, r.consequent,
         r.freq_s / a.freq AS confidence,
         (r.freq_s / a.freq) / (one.freq / (SELECT n FROM n_baskets)) AS lift,
         r.freq_s / (SELECT n FROM n_baskets) AS support
  FROM rules r JOIN sets a ON a.items = r.antecedent JOIN sets one ON one.items = r.consequent
)
SELECT antecedent, consequent, confidence, lift, support FROM scored WHERE confidence >= 0.6
