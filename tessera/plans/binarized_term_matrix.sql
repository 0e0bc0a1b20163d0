-- One row per document and distinct lower-cased run of Unicode letters, flagged present.
SELECT DISTINCT doc_id, lower(t) AS term, 1 AS present
FROM (SELECT doc_id, unnest(regexp_extract_all(text, '\p{L}+')) AS t FROM documents)
