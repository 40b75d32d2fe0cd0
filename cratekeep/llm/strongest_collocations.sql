WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents),
split AS (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces),
totals AS (SELECT lang, sum(len(words))::BIGINT AS n FROM split GROUP BY lang),
runs AS (
    SELECT lang, unnest(list_transform(range(1, len(words) - size + 2), lambda i: words[i : i + size - 1])) AS words
    FROM split, range(1, 6) sizes(size)),
frequent AS (SELECT lang, words, array_to_string(words, ' ') AS phrase, count(*) AS a FROM runs GROUP BY ALL HAVING a >= 100),
cuts AS (SELECT *, unnest(range(1, len(words))) AS k FROM frequent),
weakest AS (
    SELECT cuts.lang, cuts.phrase, cuts.a, head.a AS l, rest.a AS r, n,
           (1000::HUGEINT * cuts.a * n // (head.a::HUGEINT * rest.a))::BIGINT AS score
    FROM cuts
    JOIN frequent head ON head.lang = cuts.lang AND head.words = cuts.words[:k]
    JOIN frequent rest ON rest.lang = cuts.lang AND rest.words = cuts.words[k + 1:]
    JOIN totals ON totals.lang = cuts.lang
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, k) = 1)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, phrase, a, l, r, n, score
FROM weakest
WHERE NOT EXISTS (
    FROM frequent longer
    WHERE longer.lang = weakest.lang AND longer.a >= weakest.a AND longer.phrase <> weakest.phrase
      AND contains(' ' || longer.phrase || ' ', ' ' || weakest.phrase || ' '))
QUALIFY rank <= 2000
