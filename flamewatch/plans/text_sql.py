"""DuckDB SQL equivalents of the jobs in ``flamewatch.plans.text`` that have exact results."""

from flamewatch.plans.common_sql import (
    cleaning_ctes,
    dense_tfidf_cte,
    join_tokens_expr,
    rated_labels_cte,
    split_sentences_expr,
    tfidf_ctes,
)
from flamewatch.plans.features_sql import FEATURES_CSV

_STAGE_TABLES = {
    "tokens": ("tokens", "token"),
    "stop_words": ("kept", "token"),
    "punctuation": ("stripped", "token"),
    "lemmas": ("terms", "term"),
}

_POSITION = "(row_number() OVER (PARTITION BY id ORDER BY place) - 1)::INT AS position"


def _token_count_expr(stage: str) -> str:
    return f"(SELECT count(*) FROM {stage} WHERE id = docs.id)::INT"


LOWERCASE_TEXT = "SELECT comment_id, lower(coalesce(comment_text, '')) AS lower_text FROM talk_comments"

SPLIT_SENTENCES = f"""
SELECT comment_id, (generate_subscripts(pieces, 1) - 1)::INT AS position, unnest(pieces) AS sentence
FROM (SELECT comment_id, {split_sentences_expr("comment_text")} AS pieces FROM talk_comments)"""

TOKENIZE_WORDS = (
    f"WITH {cleaning_ctes()} SELECT id AS comment_id, {_POSITION}, token FROM tokens"
)

REMOVE_STOP_WORDS = f"""
WITH {cleaning_ctes()}
SELECT id AS comment_id, {join_tokens_expr("kept")} AS kept_text,
    {_token_count_expr("kept")} AS n_kept, {_token_count_expr("tokens")} - {_token_count_expr("kept")} AS n_removed
FROM docs"""

STRIP_PUNCTUATION = f"""
WITH {cleaning_ctes()}
SELECT id AS comment_id, {join_tokens_expr("stripped")} AS stripped_text,
    {_token_count_expr("stripped")} AS n_tokens, {_token_count_expr("kept")} - {_token_count_expr("stripped")} AS n_emptied
FROM docs"""

DROP_EMPTY_TOKENS = (
    f"WITH {cleaning_ctes()} SELECT id AS comment_id, {_POSITION}, token FROM stripped"
)

BUILD_LEMMA_LEXICON = f"""
WITH {cleaning_ctes()}
SELECT token AS form, term AS lemma, if(irregular.lemma IS NULL, 'suffix', 'irregular') AS origin, count(*) AS n_tokens
FROM terms LEFT JOIN irregular USING (token) WHERE token <> term GROUP BY ALL"""

LEMMATIZE_TOKENS = f"WITH {cleaning_ctes()} SELECT id AS comment_id, {_POSITION}, token, term AS lemma FROM terms"

JOIN_TOKENS = f"WITH {cleaning_ctes()} SELECT id AS comment_id, {join_tokens_expr('terms', 'term')} AS clean_text FROM docs"

CLEAN_COMMENTS = f"""
WITH {cleaning_ctes()}
SELECT id AS comment_id, {join_tokens_expr("terms", "term")} AS clean_text, {_token_count_expr("terms")} AS n_tokens FROM docs"""

PREVIEW_STAGES = f"""
WITH {tfidf_ctes()},
shown AS (SELECT * FROM docs ORDER BY id LIMIT 5), {dense_tfidf_cte("shown")},
stages AS (
    SELECT id AS comment_id,
        lower(coalesce(text, '')) AS lower,
        coalesce(array_to_string({split_sentences_expr("lower(text)")}, '|'), '') AS sentences,
        {", ".join(f"{join_tokens_expr(*source)} AS {stage}" for stage, source in _STAGE_TABLES.items())},
        (SELECT {FEATURES_CSV} FROM dense WHERE id = docs.id) AS features
    FROM shown AS docs)
SELECT * FROM stages UNPIVOT (value FOR stage IN (lower, sentences, {", ".join(_STAGE_TABLES)}, features))"""

CLEANING_STAGE_COUNTS = f"WITH {cleaning_ctes()} " + " UNION ALL ".join(f"""
SELECT '{stage}' AS stage, count(*) AS n_tokens, count(DISTINCT {column}) AS n_distinct,
    (SELECT count(*) FROM docs) - count(DISTINCT id) AS n_empty_comments
FROM {table}""" for stage, (table, column) in _STAGE_TABLES.items())

TOP_TERMS_PER_LABEL = f"""
WITH {cleaning_ctes()}, {rated_labels_cte()},
sizes AS (SELECT target, sum(label) AS p, sum(1 - label) AS q FROM rated GROUP BY 1),
holders AS (
    SELECT target, term, count(*) FILTER (label = 1) AS n_positive, count(*) FILTER (label = 0) AS n_negative
    FROM (SELECT DISTINCT id, term FROM terms) JOIN rated USING (id) GROUP BY ALL HAVING n_positive >= 5)
SELECT target,
    row_number() OVER (
        PARTITION BY target ORDER BY (n_positive + 1) / (n_negative + 1) DESC, n_positive DESC, term)::INT AS rank,
    term, n_positive, n_negative,
    ((n_positive + 1) / (p + 2)) / ((n_negative + 1) / (q + 2)) AS lift
FROM holders JOIN sizes USING (target) QUALIFY rank <= 20"""

_CORPUS_AND_FEED = """
SELECT {'source': 'corpus', 'comment_id': comment_id} AS id, comment_text AS text FROM talk_comments
UNION
SELECT {'source': 'feed', 'comment_id': comment_id}, comment_text FROM comment_feed"""

_CORPUS_WORDS = (
    "(SELECT DISTINCT token AS noun FROM stripped WHERE id.source = 'corpus')"
)

LEMMATIZE_FROM_CORPUS = f"""
WITH {cleaning_ctes(_CORPUS_AND_FEED, _CORPUS_WORDS, "(SELECT '' AS form, '' AS lemma WHERE false)")}
SELECT id.source, id.comment_id, {join_tokens_expr("terms", "term")} AS clean_text, {_token_count_expr("terms")} AS n_tokens,
    {_token_count_expr("(FROM terms WHERE token <> term)")} AS n_changed
FROM docs"""
