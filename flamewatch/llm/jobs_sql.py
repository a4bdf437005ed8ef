"""DuckDB reference queries used to test the jobs that can be expressed in SQL."""

NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
),
scored AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_inner_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors query JOIN vectors other ON other.vec_id <> query.vec_id
    WHERE query.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 10
"""

REPEATED_WINDOWS_SQL = r"""
WITH words AS (
    SELECT doc_id, generate_subscripts(list, 1) AS place, unnest(list) AS word, len(list) AS n_words
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS list FROM documents)
),
windows AS (
    SELECT *, string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 49 FOLLOWING)
        AS run
    FROM words
),
judged AS (
    SELECT doc_id, place, word, place + 49 <= n_words AND min(doc_id) OVER (PARTITION BY run) < doc_id AS repeats
    FROM windows
),
covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

PHRASE_COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT lang, regexp_extract_all(unnest(regexp_split_to_array(lowered, '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS w
    FROM (
        SELECT coalesce(lang, 'und') AS lang,
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered
        FROM documents)
),
counts AS (
    SELECT lang, words, count(*) AS f
    FROM (SELECT lang, unnest(flatten([[w[i:i + k] FOR i IN range(1, len(w) - k + 1)] FOR k IN range(3)])) AS words
        FROM pieces)
    GROUP BY ALL
),
totals AS (SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE len(words) = 1 GROUP BY lang),
candidates AS (SELECT lang, words, f AS a FROM counts WHERE len(words) > 1 AND f >= 10),
inner_pairs AS (SELECT lang, unnest([words[1:2], words[2:3]]) AS words, a FROM candidates WHERE len(words) = 3),
cuts AS (
    SELECT *, unnest(range(1, len(words))) AS k
    FROM candidates
    WHERE NOT EXISTS (
        FROM inner_pairs longer
        WHERE longer.lang = candidates.lang AND longer.words = candidates.words AND 100 * longer.a >= 50 * candidates.a)
),
scored AS (
    SELECT cuts.lang, array_to_string(cuts.words, ' ') AS phrase, a, head.f AS l, rest.f AS r,
        (1000000::HUGEINT * a * a // (head.f::HUGEINT * rest.f))::BIGINT AS score
    FROM cuts
    JOIN counts head ON head.lang = cuts.lang AND head.words = cuts.words[:k]
    JOIN counts rest ON rest.lang = cuts.lang AND rest.words = cuts.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.words ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored JOIN totals USING (lang)
QUALIFY rank <= 2000
"""

_ASSIGN_CLUSTERS_CTE = """
assigned_{0} AS (
    SELECT vec_id, vector, cluster, centroid,
        list_sum([(pair[1] - pair[2]) * (pair[1] - pair[2]) FOR pair IN list_zip(vector, centroid)]) AS distance
    FROM (SELECT *, unnest((SELECT list(centroids) FROM centroids_{0} centroids), max_depth := 2) FROM vectors)
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
)"""

_UPDATE_CENTROIDS_CTE = """
centroids_{1} AS (
    SELECT cluster, coalesce(mean, centroid) AS centroid
    FROM centroids_{0} LEFT JOIN (
        SELECT cluster, list(((total - (total % n + n) % n) // n)::BIGINT ORDER BY place) AS mean
        FROM (
            SELECT cluster, place, sum(x) AS total, count(*) AS n
            FROM (SELECT cluster, generate_subscripts(vector, 1) AS place, unnest(vector) AS x FROM assigned_{0})
            GROUP BY ALL)
        GROUP BY cluster) USING (cluster)
)"""

EMBEDDING_CLUSTERS_SQL = f"""
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding IF isfinite(x)] AS vector
    FROM embeddings
    WHERE len(embedding) = 64 AND len(vector) = 64
),
centroids_0 AS (
    SELECT (row_number() OVER (ORDER BY sha256('2:' || vec_id)) - 1)::INT AS cluster, vector AS centroid
    FROM vectors
    QUALIFY cluster < 40
),{",".join(step.format(number, number + 1) for number in range(5) for step in (_ASSIGN_CLUSTERS_CTE, _UPDATE_CENTROIDS_CTE))},{_ASSIGN_CLUSTERS_CTE.format(5)}
SELECT vec_id, cluster, distance::BIGINT AS distance,
    (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
    (sum(distance) OVER ())::BIGINT AS inertia,
    sha256(array_to_string(centroid, ',')) AS centroid_sha256
FROM assigned_5
"""
