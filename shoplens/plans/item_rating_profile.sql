-- Spread, first and last rating per item; the first and last by sorted lists.
SELECT item_id, count(*) AS ratings, exp(avg(ln(rating))) AS geometric_mean, var_pop(rating) AS variance,
       count(*) FILTER (rating <= 1) > 0 AS any_low, count(*) FILTER (rating < 4) = 0 AS all_good,
       (list(rating ORDER BY rated_at, rating) FILTER (rated_at IS NOT NULL))[1] AS first_rating,
       (list(rating ORDER BY rated_at DESC, rating DESC) FILTER (rated_at IS NOT NULL))[1] AS last_rating
FROM ratings WHERE item_id IS NOT NULL AND rating IS NOT NULL GROUP BY item_id
