-- Count, sum, mean and truncated mean of ratings per item.
SELECT item_id, count(*) AS rating_count, sum(rating) AS rating_sum, sum(rating) / count(*) AS mean_rating,
       CAST(trunc(sum(rating) / count(*)) AS BIGINT) AS mean_truncated
FROM ratings WHERE item_id IS NOT NULL AND rating IS NOT NULL GROUP BY item_id
