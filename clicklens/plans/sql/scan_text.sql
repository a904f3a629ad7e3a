SELECT doc_id, CAST(line_no AS INTEGER) AS line_no, line
FROM (
  SELECT doc_id, pieces[i] AS line, i AS line_no, len(pieces) AS n, ends_with(text, chr(10)) AS ends_in_newline
  FROM (SELECT doc_id, text, string_split(text, chr(10)) AS pieces FROM documents WHERE text IS NOT NULL AND text <> '')
  CROSS JOIN LATERAL generate_series(1, len(pieces)) AS g(i)
)
WHERE NOT (ends_in_newline AND line_no = n)
