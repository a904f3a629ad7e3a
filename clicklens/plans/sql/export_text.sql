SELECT concat_ws(',',
  CAST(user_id AS VARCHAR),
  CASE WHEN username IS NULL THEN '' WHEN regexp_matches(username, '[,"\n\r]') THEN '"' || replace(username, '"', '""') || '"' ELSE username END,
  CASE WHEN name IS NULL THEN '' WHEN regexp_matches(name, '[,"\n\r]') THEN '"' || replace(name, '"', '""') || '"' ELSE name END,
  coalesce(CAST(age AS VARCHAR), ''),
  CASE WHEN professional IS NULL THEN '' WHEN regexp_matches(professional, '[,"\n\r]') THEN '"' || replace(professional, '"', '""') || '"' ELSE professional END,
  CASE WHEN city IS NULL THEN '' WHEN regexp_matches(city, '[,"\n\r]') THEN '"' || replace(city, '"', '""') || '"' ELSE city END,
  CASE WHEN sex IS NULL THEN '' WHEN regexp_matches(sex, '[,"\n\r]') THEN '"' || replace(sex, '"', '""') || '"' ELSE sex END
) AS line
FROM user_info
