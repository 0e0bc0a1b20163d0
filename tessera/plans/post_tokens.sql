-- Longest-match dictionary segmentation scanned position by position (ASCII letter-digit
-- runs and other single characters are never kept: their tags en, m and w are stop tags),
-- then stop tags and tokens dropped, blanks and digits deleted, short tokens and stop words dropped.
WITH RECURSIVE lex AS (
    SELECT word, tag, length(word) AS len FROM lexicon WHERE word IS NOT NULL AND length(word) > 0
), docs AS (
    SELECT row_number() OVER () AS rid, post_id, coalesce(text, '') AS text FROM posts
), positions(rid, pos) AS (
    SELECT rid, 1 FROM docs WHERE length(text) > 0
    UNION ALL
    SELECT p.rid,
           p.pos + coalesce((SELECT max(l.len) FROM lex l WHERE substr(d.text, p.pos, l.len) = l.word),
                            nullif(length(regexp_extract(substr(d.text, p.pos), '^[A-Za-z0-9]+')), 0),
                            1)
    FROM positions p JOIN docs d ON d.rid = p.rid
    WHERE p.pos <= length(d.text)
), tokens AS (
    SELECT p.rid, p.pos, m.word AS token, m.tag
    FROM positions p JOIN docs d ON d.rid = p.rid,
         LATERAL (SELECT l.word, l.tag FROM lex l WHERE substr(d.text, p.pos, l.len) = l.word
                  ORDER BY l.len DESC LIMIT 1) m
    WHERE p.pos <= length(d.text)
), cleaned AS (
    SELECT rid, pos, regexp_replace(token, '[\s0-9]+', '', 'g') AS term
    FROM tokens
    WHERE tag NOT IN ('w', 'ns', 'r', 'u', 'e', 'nr', 'p', 'o', 's', 't', 'tg', 'en', 'm', 'd', 'z', 'a', 'c', 'uj', 'ul')
      AND token NOT IN ('r', 'n', 'm', 'a')
), kept AS (
    SELECT rid, pos, term FROM cleaned
    WHERE length(term) >= 2 AND term NOT IN (SELECT word FROM stopwords WHERE word IS NOT NULL)
)
SELECT d.post_id, coalesce(list(k.term ORDER BY k.pos) FILTER (WHERE k.term IS NOT NULL), []) AS tokens
FROM docs d LEFT JOIN kept k ON k.rid = d.rid
GROUP BY d.rid, d.post_id
