-- One-hot vectors of feature 4 and the label, last category dropped.
WITH s AS (
  SELECT line_no, string_split(line, ' ') AS parts FROM libsvm_lines
),
kv AS (
  SELECT line_no, parts[1] AS s_label, parts[2:] AS pairs FROM s
),
checked AS (
  SELECT line_no, s_label, pairs,
         list_transform(pairs, lambda p: TRY_CAST(split_part(p, ':', 1) AS INTEGER)) AS idx,
         list_transform(pairs, lambda p: TRY_CAST(regexp_extract(p, '^[0-9]+:([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)$', 1) AS DOUBLE)) AS vals,
         list_bool_and(list_transform(pairs, lambda p: regexp_full_match(p, '[0-9]+:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?'))) AS ok_pairs
  FROM kv
),
valid AS (
  SELECT * FROM checked
  WHERE regexp_full_match(s_label, '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?')
    AND (len(pairs) = 0 OR (ok_pairs AND list_bool_and(list_transform(idx, lambda i: i IS NOT NULL AND i BETWEEN 1 AND 16))
         AND (len(idx) < 2 OR list_bool_and(list_transform(range(2, len(idx) + 1), lambda k: idx[k] > idx[k - 1])))))
),
parsed AS (
  SELECT line_no, CAST(s_label AS DOUBLE) AS label,
         list_transform(range(1, 17), lambda j: coalesce(vals[list_position(idx, j)], 0.0)) AS features
  FROM valid
),
d AS (SELECT line_no, features[4] AS f4, label FROM parsed),
ok AS (SELECT * FROM d WHERE f4 >= 0 AND f4 = floor(f4) AND label >= 0 AND label = floor(label)),
k AS (SELECT CAST(max(f4) AS INTEGER) + 1 AS k4, CAST(max(label) AS INTEGER) + 1 AS kl FROM ok)
SELECT line_no,
       list_transform(range(0, k4 - 1), lambda i: CASE WHEN i = f4 THEN 1.0 ELSE 0.0 END) AS f4_vec,
       list_transform(range(0, kl - 1), lambda i: CASE WHEN i = label THEN 1.0 ELSE 0.0 END) AS label_vec
FROM ok, k
