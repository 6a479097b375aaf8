-- Messages of the ad log: all, the well-formed, the others, and the last offset.
WITH m AS (
  SELECT log_offset, regexp_extract(value, '^([0-9]+) ([^ ]+) ([^ ]+) ([0-9]+) ([0-9]+)$', ['ms', 'p', 'c', 'u', 'a']) AS f
  FROM ad_click_log
),
v AS (
  SELECT log_offset, coalesce(TRY_CAST(f.ms AS BIGINT) <= 253402300799999 AND TRY_CAST(f.u AS BIGINT) IS NOT NULL
                              AND TRY_CAST(f.a AS BIGINT) IS NOT NULL, false) AS valid
  FROM m
)
SELECT count(*) AS messages, count(*) FILTER (WHERE valid) AS parsed, count(*) FILTER (WHERE NOT valid) AS quarantined,
       max(log_offset) AS last_offset
FROM v
