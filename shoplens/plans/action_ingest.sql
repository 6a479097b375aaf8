-- Valid actions with their id lists as integer arrays.
SELECT date, user_id, session_id, page_id, action_time, search_keyword, click_category_id, click_product_id,
       list_transform(list_filter(list_transform(string_split(order_category_ids, ','), lambda x: trim(x)), lambda x: x <> ''), lambda x: CAST(x AS BIGINT)) AS order_category_ids,
       list_transform(list_filter(list_transform(string_split(order_product_ids, ','), lambda x: trim(x)), lambda x: x <> ''), lambda x: CAST(x AS BIGINT)) AS order_product_ids,
       list_transform(list_filter(list_transform(string_split(pay_category_ids, ','), lambda x: trim(x)), lambda x: x <> ''), lambda x: CAST(x AS BIGINT)) AS pay_category_ids,
       list_transform(list_filter(list_transform(string_split(pay_product_ids, ','), lambda x: trim(x)), lambda x: x <> ''), lambda x: CAST(x AS BIGINT)) AS pay_product_ids,
       city_id
FROM user_visit_action
WHERE session_id IS NOT NULL AND action_time IS NOT NULL
  AND (order_category_ids IS NULL OR coalesce(list_bool_and(list_transform(list_filter(list_transform(string_split(order_category_ids, ','), lambda x: trim(x)), lambda x: x <> ''), lambda x: regexp_full_match(x, '[+-]?[0-9]+') AND TRY_CAST(x AS BIGINT) IS NOT NULL)), true))
  AND (order_product_ids IS NULL OR coalesce(list_bool_and(list_transform(list_filter(list_transform(string_split(order_product_ids, ','), lambda x: trim(x)), lambda x: x <> ''), lambda x: regexp_full_match(x, '[+-]?[0-9]+') AND TRY_CAST(x AS BIGINT) IS NOT NULL)), true))
  AND (pay_category_ids IS NULL OR coalesce(list_bool_and(list_transform(list_filter(list_transform(string_split(pay_category_ids, ','), lambda x: trim(x)), lambda x: x <> ''), lambda x: regexp_full_match(x, '[+-]?[0-9]+') AND TRY_CAST(x AS BIGINT) IS NOT NULL)), true))
  AND (pay_product_ids IS NULL OR coalesce(list_bool_and(list_transform(list_filter(list_transform(string_split(pay_product_ids, ','), lambda x: trim(x)), lambda x: x <> ''), lambda x: regexp_full_match(x, '[+-]?[0-9]+') AND TRY_CAST(x AS BIGINT) IS NOT NULL)), true))
