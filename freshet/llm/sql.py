"""DuckDB reference queries for the corpus jobs, covering the results expressible in SQL."""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON c.vec_id != q.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scores QUALIFY rank <= 10
"""

URL_PARTS_AND_RULES = """
WITH parts AS (
    SELECT page_id,
        translate(coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages
), rules(domain, prefix) AS (
    VALUES ('net', '/'), ('example.net', '/en/'), ('example.com', '/de/'), ('org', '/fr/')
)
SELECT *, (
    SELECT arg_max(domain || prefix, length(domain || prefix)) FROM rules
    WHERE (host = domain OR ends_with(host, '.' || domain)) AND starts_with(path, prefix)
) AS rule
FROM parts
"""

_ASCII_LOWER_TEMPLATE = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

TEXT_STATISTICS = r"""
WITH texts AS (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(body, chr(10)), lambda l: regexp_matches(l, '[^\x20\x09-\x0D]'))
            AS lines
    FROM documents
), windows AS (
    SELECT row_no, unnest(range(1, len(words) - 6)) AS place,
        unnest(list_transform(range(1, len(words) - 6), lambda n: words[n:n + 7])) AS wording
    FROM texts
), repeats AS (
    SELECT row_no, place FROM windows QUALIFY count(*) OVER (PARTITION BY row_no, wording) > 1
), covered AS (
    SELECT row_no, count(DISTINCT place + step) AS repeated
    FROM repeats, range(8) steps(step) GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(repeated, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (row_no)
"""

COLLOCATIONS = rf"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
        unnest(regexp_split_to_array({_ASCII_LOWER_TEMPLATE.format("text")}, '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
), worded AS (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS w FROM pieces),
occurrences AS (
    SELECT lang, unnest(list_transform(range(len(w) - more), lambda i: w[i + 1:i + 1 + more])) AS w
    FROM worded, range(5) lengths(more)
), totals AS (SELECT lang, sum(len(w))::BIGINT AS n FROM worded GROUP BY lang),
frequent AS (SELECT lang, w, count(*) AS f FROM occurrences GROUP BY ALL HAVING f >= 100),
cuts AS (SELECT lang, w, f AS a, unnest(range(1, len(w))) AS k FROM frequent),
scored AS (
    SELECT c.lang, array_to_string(c.w, ' ') AS phrase, a, head.f AS l, rest.f AS r, n,
        (1000::HUGEINT * a * n // (l::HUGEINT * r))::BIGINT AS score
    FROM cuts c JOIN totals USING (lang)
    JOIN frequent head ON head.lang = c.lang AND head.w = c.w[:k]
    JOIN frequent rest ON rest.lang = c.lang AND rest.w = c.w[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.w ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored s
WHERE NOT EXISTS (
    SELECT 1 FROM scored longer
    WHERE longer.lang = s.lang AND longer.phrase != s.phrase AND longer.a >= s.a
        AND contains(' ' || longer.phrase || ' ', ' ' || s.phrase || ' ')
)
QUALIFY rank <= 2000
"""

HARD_NEGATIVES = """
WITH vectors AS (
    SELECT vec_id, label, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE label IS NOT NULL AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT a.vec_id AS anchor_id, c.vec_id, a.label = c.label AS alike,
        list_inner_product(a.vector, c.vector)::BIGINT AS score
    FROM vectors a JOIN vectors c ON c.vec_id != a.vec_id
    WHERE a.vec_id % 100 = 0
), positives AS (
    SELECT * FROM scores WHERE alike
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT anchor_id, p.vec_id AS positive_id,
    row_number() OVER (PARTITION BY anchor_id, p.vec_id ORDER BY n.score DESC, n.vec_id)::INT
        AS rank,
    n.vec_id AS negative_id, p.score AS positive_score, n.score AS negative_score
FROM positives p JOIN scores n USING (anchor_id)
WHERE NOT n.alike AND 100 * n.score BETWEEN 80 * p.score AND 100 * p.score
QUALIFY rank <= 5
"""
