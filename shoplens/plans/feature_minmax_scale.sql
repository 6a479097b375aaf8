-- Features rescaled to [0, 1]; 0.5 for a constant feature.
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
fx AS (SELECT line_no, unnest(range(1, 17)) AS j, unnest(features) AS x FROM parsed),
st AS (SELECT j, min(x) AS lo, max(x) AS hi, stddev_samp(x) AS sd FROM fx GROUP BY j)
SELECT fx.line_no, list(CASE WHEN st.hi = st.lo THEN 0.5 ELSE (fx.x - st.lo) / (st.hi - st.lo) END ORDER BY fx.j) AS scaled
FROM fx JOIN st USING (j) GROUP BY fx.line_no
