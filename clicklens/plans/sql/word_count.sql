SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_split_to_array(text, '[\n ]')) AS word FROM documents WHERE text IS NOT NULL)
WHERE word <> ''
GROUP BY word
