-- Profession strings indexed by descending frequency, ties by the string.
SELECT professional, count(*) AS frequency,
       row_number() OVER (ORDER BY count(*) DESC, professional) - 1 AS label_index
FROM user_info WHERE professional IS NOT NULL GROUP BY professional
