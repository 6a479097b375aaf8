-- Posts per news group (the path segment before the last).
SELECT string_split(path, '/')[-2] AS news_group, count(*) AS doc_count FROM posts GROUP BY 1
