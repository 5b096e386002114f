-- Where the three plain license phrases stand among each document's words.
WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words, row_number() OVER () AS row_no
    FROM documents
),
words AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM split
),
places AS (
    SELECT row_no, place,
        CASE
            WHEN [word, lead(word) OVER text, lead(word, 2) OVER text] = ['cc', 'by', 'nc'] THEN 'cc-by-nc'
            ELSE CASE [word, lead(word) OVER text, lead(word, 2) OVER text, lead(word, 3) OVER text]
                WHEN ['under', 'the', 'mit', 'license'] THEN 'mit'
                WHEN ['apache', 'license', 'version', '2'] THEN 'apache-2'
            END
        END AS label
    FROM words
    WINDOW text AS (PARTITION BY row_no ORDER BY place)
    QUALIFY label IS NOT NULL
)
SELECT doc_id, n_words, count(place) AS n_base, min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM (SELECT row_no, doc_id, len(words) AS n_words FROM split) LEFT JOIN places USING (row_no)
GROUP BY row_no, doc_id, n_words
