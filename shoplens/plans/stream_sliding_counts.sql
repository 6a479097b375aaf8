-- Token counts over 60-second windows starting every 10 seconds.
WITH t AS (
  SELECT line_id, arrival_time, unnest(list_filter(regexp_split_to_array(line, '\s+'), lambda x: x <> '')) AS word
  FROM stream_lines
),
s AS (
  SELECT word, time_bucket(INTERVAL 10 SECOND, arrival_time) - INTERVAL (k * 10) SECOND AS window_start
  FROM t, range(0, 6) r(k)
)
SELECT window_start, window_start + INTERVAL 60 SECOND AS window_end, word, count(*) AS word_count
FROM s GROUP BY 1, 2, 3
