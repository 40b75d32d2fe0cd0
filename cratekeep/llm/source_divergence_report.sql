WITH docs AS (
    SELECT row_number() OVER () AS number, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents),
uses AS (SELECT number, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs),
kept AS (SELECT lang, term, count(*) AS n FROM uses GROUP BY ALL HAVING count(DISTINCT number) >= 30),
sources AS (SELECT DISTINCT lang, source FROM docs),
counted AS (SELECT lang, source, term, count(*) AS n FROM uses GROUP BY ALL),
shares AS (
    SELECT lang, source, term, coalesce(counted.n, 0) AS own,
           1 + 1000000000::HUGEINT * (own + 5) // sum(own + 5) OVER per_source AS p,
           1 + 1000000000::HUGEINT * (kept.n + 5) // sum(kept.n + 5) OVER per_source AS q
    FROM sources JOIN kept USING (lang) LEFT JOIN counted USING (lang, source, term)
    WINDOW per_source AS (PARTITION BY lang, source)),
distances AS (
    SELECT lang, one.source, other.source AS item, sum(abs(one.p - other.p)) AS value
    FROM shares one JOIN shares other USING (lang, term) GROUP BY ALL),
pairs AS (SELECT lang, one.source, other.source AS item FROM sources one JOIN sources other USING (lang)),
items AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM pairs LEFT JOIN distances USING (lang, source, item) WHERE item <> source
    UNION ALL
    SELECT lang, source, 'term', term, p - q FROM shares WHERE own > 0 AND p > q)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM items QUALIFY part = 'pair' OR rank <= 50
