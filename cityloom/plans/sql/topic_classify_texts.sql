-- The naive Bayes probability of each topic for every unlabelled text.
WITH texts AS (
    SELECT text_id, topic, list_filter(
        regexp_extract_all(regexp_replace(lower(text), '[^a-z\pZ\t-\r\x85]', '', 'g'), '[a-z]{2,}'),
        lambda word: word NOT IN ('the', 'and', 'of', 'to', 'in', 'is', 'for', 'on', 'with', 'at')
    ) AS words
    FROM city_texts WHERE text <> '' OR text = '' AND topic IS NOT NULL
), counts AS (
    SELECT text_id, topic, term, count(*) AS term_count
    FROM (
        SELECT *, unnest(words) AS term
        FROM texts
    )
    GROUP BY ALL
), vocabulary AS (
    SELECT term, ln((1 + (SELECT count(*) FROM texts WHERE topic IS NOT NULL)) / (1 + count(*))) + 1 AS idf
    FROM counts WHERE topic IS NOT NULL GROUP BY term ORDER BY sum(term_count) DESC, term LIMIT 500
), weights AS (
    SELECT *, term_count * idf / sqrt(sum(pow(term_count * idf, 2)) OVER (PARTITION BY text_id)) AS weight
    FROM counts JOIN vocabulary USING (term)
), topics AS (
    SELECT topic, count(*) / sum(count(*)) OVER () AS prior FROM texts WHERE topic IS NOT NULL GROUP BY topic
), likelihoods AS (
    SELECT topic, term, coalesce(fsum(weight), 0) + 0.1 AS mass,
        mass / sum(mass) OVER (PARTITION BY topic) AS probability
    FROM (SELECT topic, unnest((SELECT list(term) FROM vocabulary)) AS term FROM topics)
    LEFT JOIN weights USING (topic, term)
    GROUP BY topic, term
), evidence AS (
    SELECT text_id, likelihoods.topic, weight * ln(probability) AS score
    FROM weights JOIN likelihoods USING (term) WHERE weights.topic IS NULL
    UNION ALL
    SELECT text_id, unnest((SELECT list({'class': topic, 'score': ln(prior)}) FROM topics), recursive := true)
    FROM texts WHERE topic IS NULL
), odds AS (
    SELECT text_id, topic, exp(sum(score) - max(sum(score)) OVER (PARTITION BY text_id)) AS relative
    FROM evidence GROUP BY text_id, topic
)
SELECT text_id, topic, relative / sum(relative) OVER (PARTITION BY text_id) AS probability,
    row_number() OVER (PARTITION BY text_id ORDER BY relative DESC, topic) = 1 AS is_predicted
FROM odds
