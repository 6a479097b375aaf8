-- Token counts per 5-second tumbling window of arrival time.
WITH t AS (
  SELECT line_id, arrival_time, unnest(list_filter(regexp_split_to_array(line, '\s+'), lambda x: x <> '')) AS word
  FROM stream_lines
)
SELECT time_bucket(INTERVAL 5 SECOND, arrival_time) AS window_start,
       time_bucket(INTERVAL 5 SECOND, arrival_time) + INTERVAL 5 SECOND AS window_end,
       word, count(*) AS word_count
FROM t GROUP BY 1, 2, 3
