"""DuckDB SQL for the final output of the jobs in ``flamewatch.plans.streams`` that have exact results."""

from flamewatch.functions.labels import LABELS
from flamewatch.plans.common_sql import (
    CORPUS,
    FEED,
    LABEL_COLUMNS,
    LABEL_TOTAL,
    LATEST_RATINGS,
    cleaning_ctes,
    join_tokens_expr,
    logistic_score_ctes,
    rated_labels_cte,
    tfidf_ctes,
)
from flamewatch.plans.files_sql import PARSED_LINES, VALID_TEXTS

_NOT_IN_CORPUS = "comment_id NOT IN (SELECT comment_id FROM talk_comments)"

STREAM_INGEST_FILES = f"""
WITH {PARSED_LINES}, {cleaning_ctes(VALID_TEXTS)}
SELECT file_name, source_id, {join_tokens_expr("terms", "term")} AS clean_text, {LABEL_COLUMNS} FROM docs"""

STREAM_CATEGORIZE_COMMENTS = f"""
WITH {logistic_score_ctes(FEED)}
SELECT comment_id, page_id,
    coalesce(string_agg(target, ',' ORDER BY target) FILTER (prediction = 1), '') AS categories,
    first(target ORDER BY margin DESC, target) AS top_target,
    max(score) AS top_score
FROM (SELECT DISTINCT * FROM comment_feed) JOIN logistic ON id = comment_id GROUP BY ALL"""

STREAM_HOURLY_FLAGS = f"""
WITH {logistic_score_ctes(FEED)},
times AS (SELECT DISTINCT comment_id AS id, coalesce(posted_at, received_at) AS posted FROM comment_feed)
SELECT posted::DATE AS day, hour(posted)::INT AS hour, target,
    count(*) AS n_comments, sum(prediction)::BIGINT AS n_flagged, avg(prediction) AS flag_share
FROM times JOIN logistic USING (id) GROUP BY ALL"""

STREAM_UPDATE_IDF = f"""
WITH {tfidf_ctes(f"{CORPUS} UNION ALL {FEED} WHERE {_NOT_IN_CORPUS}")}
SELECT * FROM idf"""

STREAM_CONFUSION_MATRIX = f"""
WITH {logistic_score_ctes(FEED)}, {LATEST_RATINGS}, {rated_labels_cte("latest")}
SELECT target, label, prediction, count(*) AS n FROM logistic JOIN rated USING (id, target) GROUP BY ALL"""

MERGE_NEW_RATINGS = f"""
WITH {LATEST_RATINGS},
merged AS (
    SELECT comment_id, page_id, comment_text, {LABEL_COLUMNS}, 'kept' AS action
    FROM talk_comments ANTI JOIN latest USING (comment_id)
    UNION ALL
    SELECT comment_id, page_id, comment_text, {", ".join(f"latest.{label}" for label in LABELS)}, 'updated'
    FROM talk_comments JOIN latest USING (comment_id)
    UNION ALL
    SELECT DISTINCT comment_id, page_id, comment_text, {LABEL_COLUMNS}, 'inserted'
    FROM comment_feed JOIN latest USING (comment_id) WHERE {_NOT_IN_CORPUS})
SELECT * EXCLUDE (action), {LABEL_TOTAL} AS label_total, action FROM merged"""
