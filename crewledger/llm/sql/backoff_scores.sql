-- Marks for the start and the end of a text contain white space, which no word does.
WITH texts AS (
    SELECT doc_id, [e'\tbegin'] || regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) || [e'\tend'] AS tokens
    FROM documents
), tokens AS (
    SELECT doc_id, generate_subscripts(tokens, 1) AS place, unnest(tokens) AS token FROM texts
), exploded AS (
    SELECT
        doc_id,
        place,
        unnest([1, 2, 3]) AS size,
        unnest([token, one_back || ' ' || token, two_back || ' ' || one_back || ' ' || token])
            AS gram
    FROM (
        SELECT *, lag(token) OVER text AS one_back, lag(token, 2) OVER text AS two_back
        FROM tokens
        WINDOW text AS (PARTITION BY doc_id ORDER BY place)
    )
), elsewhere AS (
    SELECT
        doc_id,
        place,
        max(total - own) FILTER (size = 1) AS unigram,
        max(total - own) FILTER (size = 2) AS bigram,
        max(total - own) FILTER (size = 3) AS trigram
    FROM exploded
    JOIN (SELECT gram, count(*) AS total FROM exploded GROUP BY ALL) USING (gram)
    JOIN (SELECT doc_id, gram, count(*) AS own FROM exploded GROUP BY ALL) USING (doc_id, gram)
    GROUP BY ALL
), scored AS (
    SELECT
        doc_id,
        place,
        count(bigram) OVER () - count(bigram) OVER (PARTITION BY doc_id) AS other_tokens,
        CASE
            WHEN trigram > 0 THEN trigram / lag(bigram) OVER text
            WHEN bigram > 0 THEN bigram / lag(unigram) OVER text
            ELSE 0.4 * (unigram + 1) / (other_tokens + 1)
        END * if(trigram = 0, 0.4, 1) AS score
    FROM elsewhere
    WINDOW text AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(*) AS n_tokens, sum(log10(score)) AS log10_score
FROM scored
WHERE place > 1
GROUP BY ALL
