-- Label and eight features of well-formed 'label,f1 ... f8' lines.
SELECT line_no, CAST(split_part(line, ',', 1) AS DOUBLE) AS label,
       list_transform(string_split(split_part(line, ',', 2), ' '), lambda x: CAST(x AS DOUBLE)) AS features
FROM regression_lines
WHERE regexp_full_match(line, '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?,[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?(?: [+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?){7}')
