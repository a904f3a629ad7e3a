SELECT session_id,
  '(' || session_id || ',sessionid=' || session_id
  || '|searchKeywords=' || array_to_string(search_keywords, ',')
  || '|clickCategoryIds=' || array_to_string(click_category_ids, ',')
  || '|visitLength=' || CAST(visit_length AS VARCHAR)
  || '|stepLength=' || CAST(step_length AS VARCHAR)
  || '|startTime=' || strftime(start_time, '%Y-%m-%d %H:%M:%S')
  || '|age=' || coalesce(CAST(age AS VARCHAR), '')
  || '|professional=' || coalesce(professional, '')
  || '|city=' || coalesce(city, '')
  || '|sex=' || coalesce(sex, '')
  || ')' AS value
FROM profiles
