-- Every source meets every kept term of its language here, whether it uses the term or not.
WITH docs AS (
    SELECT row_number() OVER () AS row_no, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), tokens AS MATERIALIZED (
    SELECT row_no, lang, source,
           unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM docs
), kept AS (
    SELECT lang, term, count(*) AS n FROM tokens GROUP BY ALL HAVING count(DISTINCT row_no) >= 10
), in_langs AS (
    SELECT lang, term, 1 + 1000000000 * (n + 2)::HUGEINT // sum(n + 2) OVER (PARTITION BY lang) AS q
    FROM kept
), sources AS (
    SELECT DISTINCT lang, source FROM docs
), counts AS (
    SELECT lang, source, term, q, count(row_no) AS n
    FROM sources JOIN in_langs USING (lang) LEFT JOIN tokens USING (lang, source, term)
    GROUP BY ALL
), shares AS (
    SELECT *, 1 + 1000000000 * (n + 2)::HUGEINT // sum(n + 2) OVER (PARTITION BY lang, source) AS p
    FROM counts
), sums AS (
    SELECT a.lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS value
    FROM shares a JOIN shares b USING (lang, term)
    GROUP BY ALL
), parts AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM sources JOIN sources others(lang, item) USING (lang) LEFT JOIN sums USING (lang, source, item)
    WHERE source <> item
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM parts
QUALIFY part = 'pair' OR rank <= 10
