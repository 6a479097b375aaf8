-- Payments credited to the ad of the user's latest counted click; each payment is matched with all clicks before it.
WITH m AS (
  SELECT log_offset, value FROM ad_click_log
  WHERE regexp_matches(coalesce(value, ''), '^([0-9]+) ([^ ]+) ([^ ]+) ([0-9]+) ([0-9]+)$')
),
c AS (
  SELECT log_offset, make_timestamp(TRY_CAST(split_part(value, ' ', 1) AS BIGINT) * 1000) AS click_time,
         TRY_CAST(split_part(value, ' ', 4) AS BIGINT) AS user_id, TRY_CAST(split_part(value, ' ', 5) AS BIGINT) AS ad_id
  FROM m
  WHERE TRY_CAST(split_part(value, ' ', 1) AS BIGINT) IS NOT NULL
    AND TRY_CAST(split_part(value, ' ', 4) AS BIGINT) IS NOT NULL
    AND TRY_CAST(split_part(value, ' ', 5) AS BIGINT) IS NOT NULL
),
numbered AS (
  SELECT user_id, log_offset,
         row_number() OVER (PARTITION BY CAST(click_time AS DATE), user_id, ad_id ORDER BY log_offset) AS n
  FROM c
),
cut AS (SELECT user_id, min(log_offset) AS cutoff FROM numbered WHERE n = 100 GROUP BY user_id),
counted AS (
  SELECT c.* FROM c LEFT JOIN cut ON cut.user_id = c.user_id
  WHERE cut.cutoff IS NULL OR c.log_offset <= cut.cutoff
),
payments AS (
  SELECT row_number() OVER () AS payment, user_id, action_time AT TIME ZONE 'UTC' AS paid_at FROM user_visit_action
  WHERE user_id IS NOT NULL AND action_time IS NOT NULL AND pay_category_ids IS NOT NULL
),
credited AS (
  SELECT payment, p.user_id, arg_max(ad_id, (click_time, log_offset)) AS ad_id
  FROM payments p JOIN counted k ON k.user_id = p.user_id AND k.click_time <= p.paid_at
  GROUP BY payment, p.user_id
)
SELECT a.ad_id, a.click_count, coalesce(pay_count, 0) AS pay_count, coalesce(paying_users, 0) AS paying_users
FROM (SELECT ad_id, count(*) AS click_count FROM counted GROUP BY ad_id) a
LEFT JOIN (SELECT ad_id, count(*) AS pay_count, count(DISTINCT user_id) AS paying_users
           FROM credited GROUP BY ad_id) p ON p.ad_id = a.ad_id
