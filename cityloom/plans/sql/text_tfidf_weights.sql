-- The TF-IDF weights of the 500 commonest words.
WITH texts AS (
    SELECT text_id, topic, list_filter(
        regexp_extract_all(regexp_replace(lower(text), '[^a-z\pZ\t-\r\x85]', '', 'g'), '[a-z]{2,}'),
        lambda word: word NOT IN ('the', 'and', 'of', 'to', 'in', 'is', 'for', 'on', 'with', 'at')
    ) AS words
    FROM city_texts WHERE text IS NOT NULL
), counts AS (
    SELECT text_id, topic, term, count(*) AS term_count
    FROM (
        SELECT *, unnest(words) AS term
        FROM texts
    )
    GROUP BY ALL
), vocabulary AS (
    SELECT term, ln((1 + (SELECT count(*) FROM texts)) / (1 + count(*))) + 1 AS idf
    FROM counts GROUP BY term ORDER BY sum(term_count) DESC, term LIMIT 500
), weights AS (
    SELECT *, term_count * idf / sqrt(sum(pow(term_count * idf, 2)) OVER (PARTITION BY text_id)) AS weight
    FROM counts JOIN vocabulary USING (term)
)
SELECT text_id, term, term_count, weight FROM weights
