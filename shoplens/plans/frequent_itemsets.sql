-- Category sets ordered together in at least 1% of session baskets, grown one
-- item at a time from frequent sets (every subset of a frequent set is frequent).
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
)
SELECT items, freq FROM sets
