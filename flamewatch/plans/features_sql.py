"""DuckDB reference queries for the jobs in ``flamewatch.plans.features``."""

from flamewatch.functions.labels import LABELS
from flamewatch.plans.common_sql import (
    ALL_RATED,
    BUCKETS,
    FEED,
    LABEL_COLUMNS,
    LATEST_RATINGS,
    TARGETS,
    counted,
    dense_tfidf_cte,
    rated_labels_cte,
    tfidf_ctes,
)

_SIX_DECIMALS = "printf('%.6f', tfidf)"

_CORPUS_AND_FEED = """
    SELECT struct_pack(is_new := false, comment_id) AS id, comment_text AS text FROM talk_comments
    UNION SELECT struct_pack(is_new := true, comment_id), comment_text FROM comment_feed"""

FEATURES_CSV = f"string_agg(if(tfidf = 0, '0', {_SIX_DECIMALS}), ',' ORDER BY bucket)"

HASHED_TERM_FREQUENCIES = (
    f"WITH {counted()} SELECT id AS comment_id, bucket, tf FROM counts"
)

FIT_IDF = f"WITH {tfidf_ctes()} SELECT * FROM idf"

TFIDF_FEATURES = (
    f"WITH {tfidf_ctes()} SELECT id AS comment_id, bucket, tfidf FROM weights"
)

TFIDF_NEW_COMMENTS = f"""
WITH {tfidf_ctes(_CORPUS_AND_FEED, fitted_on="NOT id.is_new")}
SELECT id.comment_id, bucket, tf, tfidf FROM weights WHERE id.is_new"""

SERIALIZE_FEATURES = f"""
WITH {tfidf_ctes()}, {dense_tfidf_cte()}
SELECT id AS comment_id, {FEATURES_CSV} AS features_csv FROM dense GROUP BY id"""

JOIN_FEATURES_LABELS = f"""
WITH {tfidf_ctes(FEED)}, {LATEST_RATINGS},
features AS (
    SELECT id AS comment_id, count(bucket)::INT AS n_buckets, coalesce(sum(tfidf), 0) AS tfidf_sum
    FROM docs LEFT JOIN weights USING (id) GROUP BY id)
SELECT comment_id, n_buckets IS NOT NULL AS has_features, rating_id IS NOT NULL AS has_labels,
    n_buckets, tfidf_sum, {LABEL_COLUMNS}
FROM features FULL JOIN latest USING (comment_id)"""

ASSEMBLE_TARGET_FEATURES = f"""
WITH {tfidf_ctes()},
sets AS (
    SELECT comment_id AS id, [{LABEL_COLUMNS}] AS labels, unnest({list(LABELS)}) AS target, unnest(range(1, 7)) AS own
    FROM talk_comments WHERE {ALL_RATED}),
text_pairs AS (
    SELECT id, list(bucket || ':' || {_SIX_DECIMALS} ORDER BY bucket) AS pairs
    FROM weights WHERE tfidf <> 0 GROUP BY id)
SELECT id AS comment_id, target, labels[own] AS label,
    coalesce(array_to_string(list_concat(
        pairs, [(999 + i) || ':1.000000' FOR i IN range(1, 6) IF labels[if(i < own, i, i + 1)] = 1]
    ), ' '), '') AS features
FROM sets LEFT JOIN text_pairs USING (id)"""

BUCKET_TERMS = f"""
WITH {counted()}, {BUCKETS},
vocabulary AS (SELECT bucket, term, count(*) AS n FROM terms JOIN hashed USING (term) GROUP BY ALL)
SELECT bucket, count(term) AS n_terms, coalesce(sum(n), 0)::BIGINT AS n_tokens,
    first(term ORDER BY n DESC, term) AS top_term, max(n) / sum(n) AS top_share
FROM buckets LEFT JOIN vocabulary USING (bucket) GROUP BY bucket"""

FEATURE_RANGES = f"""
WITH {tfidf_ctes()}, {dense_tfidf_cte()}
SELECT bucket, count(*) FILTER (tfidf > 0) AS n_nonzero, min(tfidf) AS min_value, max(tfidf) AS max_value,
    avg(tfidf) AS mean_value, stddev_pop(tfidf) AS stddev_value
FROM buckets LEFT JOIN dense USING (bucket) GROUP BY bucket"""

FEATURE_LABEL_CORRELATIONS = f"""
WITH {tfidf_ctes()}, {dense_tfidf_cte()}, {rated_labels_cte()}, {TARGETS},
measured AS (
    SELECT target, bucket, count(*) AS n, nullif(corr(label, tfidf), 'nan') AS corr
    FROM dense JOIN rated USING (id) GROUP BY ALL)
SELECT target, bucket, coalesce(n, 0) AS n, corr
FROM (SELECT target, unnest(range(1000))::INT AS bucket FROM targets) LEFT JOIN measured USING (target, bucket)"""
