WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           regexp_extract_all(
               unnest(regexp_split_to_array(
                   translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                   '[.,;:!?\x0A-\x0D]'
               )),
               '[^\x20\x09]+'
           ) AS words
    FROM documents
), places AS (
    SELECT lang, unnest(words) AS w1, unnest(words[2:]) AS w2, unnest(words[3:]) AS w3 FROM pieces
), singles AS (
    SELECT lang, w1 AS w, count(*)::HUGEINT AS f FROM places GROUP BY ALL
), pairs AS (
    SELECT lang, w1, w2, count(*)::HUGEINT AS f
    FROM places WHERE w2 IS NOT NULL GROUP BY ALL HAVING f >= 10
), triples AS (
    SELECT lang, w1, w2, w3, count(*)::HUGEINT AS f
    FROM places WHERE w3 IS NOT NULL GROUP BY ALL HAVING f >= 10
), within_triples AS (
    SELECT lang, w1, w2, f FROM triples UNION ALL SELECT lang, w2, w3, f FROM triples
), cuts AS (
    SELECT p.lang, concat_ws(' ', p.w1, p.w2) AS phrase, 1 AS k, p.f AS a, x.f AS l, y.f AS r
    FROM pairs p
    JOIN singles x ON x.lang = p.lang AND x.w = p.w1
    JOIN singles y ON y.lang = p.lang AND y.w = p.w2
    ANTI JOIN within_triples t
        ON t.lang = p.lang AND t.w1 = p.w1 AND t.w2 = p.w2 AND 100 * t.f >= 50 * p.f
    UNION ALL
    SELECT t.lang, concat_ws(' ', t.w1, t.w2, t.w3), 1, t.f, x.f, y.f
    FROM triples t
    JOIN singles x ON x.lang = t.lang AND x.w = t.w1
    JOIN pairs y ON y.lang = t.lang AND y.w1 = t.w2 AND y.w2 = t.w3
    UNION ALL
    SELECT t.lang, concat_ws(' ', t.w1, t.w2, t.w3), 2, t.f, x.f, y.f
    FROM triples t
    JOIN pairs x ON x.lang = t.lang AND x.w1 = t.w1 AND x.w2 = t.w2
    JOIN singles y ON y.lang = t.lang AND y.w = t.w3
), weakest AS (
    SELECT *, 1000000 * a * a // (l * r) AS score
    FROM cuts
    QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, k) = 1
)
SELECT lang,
       row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a::BIGINT AS a, l::BIGINT AS l, r::BIGINT AS r, n, score::BIGINT AS score
FROM weakest JOIN (SELECT lang, sum(f)::BIGINT AS n FROM singles GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
