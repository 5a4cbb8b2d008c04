WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word, len(words) AS n_words FROM texts
), passages AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), counted AS (
    SELECT doc_id, place, word, place + 34 <= n_words AND count(*) OVER (PARTITION BY passage) > 1 AS repeated
    FROM passages
), judged AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed FROM counted
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
