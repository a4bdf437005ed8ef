"""Shared SQL fragments for the DuckDB reference queries that the tests compare job output against.

They favour simplicity and share no logic with the jobs. For example, lemmatization applies the suffix
rules directly to each token, and the hash is implemented in integer arithmetic.
"""

from flamewatch.functions.labels import LABELS

LABEL_COLUMNS = ", ".join(LABELS)
ALL_RATED = " AND ".join(f"{label} IN (0, 1)" for label in LABELS)
LABEL_TOTAL = f"CASE WHEN {ALL_RATED} THEN {' + '.join(LABELS)} END"

# Unicode whitespace and the four ASCII separators, for use inside a regex character class.
SPACE = r"\t-\r\x1c-\x20\x85\pZ"

TARGETS = f"targets AS (SELECT unnest({list(LABELS)}) AS target)"

BUCKETS = "buckets AS (SELECT range::INT AS bucket FROM range(1000))"

CORPUS = "SELECT comment_id AS id, comment_text AS text FROM talk_comments"

FEED = "SELECT DISTINCT comment_id AS id, comment_text AS text FROM comment_feed"

DRAW = "(('0x' || md5('42:' || comment_id)[:8])::BIGINT % 100)::INT"

LATEST_RATINGS = """
latest AS (
    SELECT * FROM comment_ratings
    QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY rated_at DESC NULLS LAST, rating_id DESC) = 1)"""


def rated_labels_cte(table: str = "talk_comments") -> str:
    """Build the ``rated(id, target, label)`` CTE, which unpivots a table's labels and keeps those that are 0 or 1."""
    return f"""
rated AS (
    SELECT comment_id AS id, target, label
    FROM {table} UNPIVOT (label FOR target IN ({LABEL_COLUMNS}))
    WHERE label IN (0, 1))"""


def split_sentences_expr(text_expr: str) -> str:
    """Build an expression that splits text into sentences at ``.``, ``!`` or ``?`` followed by whitespace."""
    pattern = rf"(?s)([.!?]|[^{SPACE}].*?(?:[.!?]|$))(?:[{SPACE}]+|$)"
    return f"regexp_extract_all(regexp_replace({text_expr}, '[{SPACE}]+$', ''), '{pattern}', 1)"


def cleaning_ctes(
    docs_query: str = CORPUS,
    nouns_table: str = "base_nouns",
    irregular_table: str = "irregular_nouns",
) -> str:
    """Build CTEs for ``docs(id, text)`` and each cleaning stage: ``tokens``, ``kept``, ``stripped``, ``terms``."""
    return f"""
docs AS ({docs_query}),
tokens AS (
    SELECT id, generate_subscripts(words, 1) AS place, unnest(words) AS token
    FROM (SELECT id, regexp_extract_all(lower(text), '[^{SPACE}]+') AS words FROM docs)),
kept AS (SELECT * FROM tokens WHERE token NOT IN (SELECT word FROM stop_words)),
stripped AS (
    SELECT * FROM (SELECT id, place, regexp_replace(token, '[[:punct:]]', '', 'g') AS token FROM kept)
    WHERE token <> ''),
words AS (SELECT DISTINCT token FROM stripped),
rewrites AS (
    SELECT token, unnest([
        token,
        regexp_replace(token, 's$', ''),
        regexp_replace(token, '(s|x|z|ch|sh)es$', '\\1'),
        regexp_replace(token, 'men$', 'man'),
        regexp_replace(token, 'ies$', 'y')]) AS noun
    FROM words),
regular AS (
    SELECT token, first(noun ORDER BY length(noun), noun) AS lemma
    FROM rewrites JOIN {nouns_table} USING (noun) GROUP BY 1),
irregular AS (
    SELECT form AS token, first(lemma ORDER BY length(lemma), lemma) AS lemma
    FROM {irregular_table} WHERE lemma IS NOT NULL GROUP BY 1),
terms AS (
    SELECT id, place, token, coalesce(irregular.lemma, regular.lemma, token) AS term
    FROM stripped LEFT JOIN irregular USING (token) LEFT JOIN regular USING (token))"""


def join_tokens_expr(stage: str, column: str = "token") -> str:
    """Build a correlated subquery that returns a stage's tokens for the current ``docs`` row, separated by spaces."""
    return f"coalesce((SELECT string_agg({column}, ' ' ORDER BY place) FROM {stage} WHERE id = docs.id), '')"


def counted(docs_query: str = CORPUS) -> str:
    """Extend ``cleaning_ctes`` with ``hashed(term, bucket)``, using MurmurHash3, and ``counts(id, bucket, tf)``."""
    return f"""{cleaning_ctes(docs_query)},
bytes AS (SELECT DISTINCT term, hex(encode(term)) || '00000000' AS digits, strlen(term) AS n FROM terms),
blocks AS (
    SELECT term, n, [
        ('0x' || digits[i + 7:i + 8] || digits[i + 5:i + 6] || digits[i + 3:i + 4] || digits[i + 1:i + 2])::UBIGINT
            * 3432918353::UBIGINT % 4294967296
        FOR i IN range(0, 2 * n + 1, 8)] AS ks
    FROM bytes),
scrambled AS (
    SELECT term, n, [((k << 15) % 4294967296 | (k >> 17)) * 461845907 % 4294967296 FOR k IN ks] AS ks FROM blocks),
mixed AS (
    SELECT term,
        list_reduce(list_prepend(42, ks[:-2]), lambda h, k:
            (((xor(h, k) << 13) % 4294967296 | (xor(h, k) >> 19)) * 5 + 3864292196) % 4294967296) AS body,
        xor(xor(body, ks[-1]), n) AS h
    FROM scrambled),
spread AS (SELECT term, xor(h, h >> 16) * 2246822507 % 4294967296 AS h FROM mixed),
spread_again AS (SELECT term, xor(h, h >> 13) * 3266489909 % 4294967296 AS h FROM spread),
signed AS (SELECT term, (xor(h, h >> 16) + 2147483648) % 4294967296 - 2147483648 AS h FROM spread_again),
hashed AS (SELECT term, ((h % 1000 + 1000) % 1000)::INT AS bucket FROM signed),
counts AS (SELECT id, bucket, count(*)::INT AS tf FROM terms JOIN hashed USING (term) GROUP BY ALL)"""


def tfidf_ctes(docs_query: str = CORPUS, fitted_on: str = "true") -> str:
    """Extend ``counted`` with ``idf``, fitted on ids matching ``fitted_on``, and ``weights(id, bucket, tf, tfidf)``."""
    return f"""{counted(docs_query)}, {BUCKETS},
frequencies AS (
    SELECT bucket,
        (SELECT count(*) FROM docs WHERE {fitted_on}) AS n_comments,
        count(tf) FILTER ({fitted_on}) AS doc_freq
    FROM buckets LEFT JOIN counts USING (bucket) GROUP BY bucket),
idf AS (SELECT *, ln((n_comments + 1) / (doc_freq + 1)) AS idf FROM frequencies),
weights AS (SELECT id, bucket, tf, tf * idf AS tfidf FROM counts JOIN idf USING (bucket))"""


def dense_tfidf_cte(ids_table: str = "docs") -> str:
    """Build the ``dense(id, bucket, tfidf)`` CTE, with a row for every id and bucket. Must follow ``tfidf_ctes``."""
    return f"""
dense AS (
    SELECT id, bucket, coalesce(tfidf, 0) AS tfidf
    FROM (SELECT id, unnest(range(1000))::INT AS bucket FROM {ids_table}) LEFT JOIN weights USING (id, bucket))"""


def logistic_score_ctes(docs_query: str = CORPUS) -> str:
    """Extend ``counted`` with ``logistic(id, target, margin, score, prediction)``, scored by the deployed models."""
    return f"""{counted(docs_query)},
pairs AS (SELECT id, unnest((SELECT list(target) FROM deployed_logistic)) AS target FROM docs),
coefficients AS (
    SELECT target, generate_subscripts(weights, 1) - 1 AS bucket, unnest(weights) AS weight FROM deployed_logistic),
products AS (SELECT id, target, sum(tf * weight) AS product FROM counts JOIN coefficients USING (bucket) GROUP BY ALL),
logistic AS (
    SELECT id, target,
        intercept + coalesce(product, 0) AS margin,
        1 / (1 + exp(-margin)) AS score,
        (margin > 0)::INT AS prediction
    FROM pairs JOIN deployed_logistic USING (target) LEFT JOIN products USING (id, target))"""
