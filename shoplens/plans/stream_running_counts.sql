-- All-time token counts: the same as the batch word count.
WITH t AS (
  SELECT line_id, arrival_time, unnest(list_filter(regexp_split_to_array(line, '\s+'), lambda x: x <> '')) AS word
  FROM stream_lines
)
SELECT word, count(*) AS word_count FROM t GROUP BY word
