"""DuckDB SQL equivalents of the jobs in ``flamewatch.plans.labels`` that have exact results."""

from flamewatch.functions.labels import LABELS
from flamewatch.plans import common_sql
from flamewatch.plans.common_sql import ALL_RATED, DRAW, LABEL_COLUMNS

_SIZES = {name: name for name in ("comment_id", "page_id", *LABELS, "toxicity")} | {
    name: f"length({name})" for name in ("comment_text", "source_split")
}

DROP_UNUSED_COLUMNS = (
    f"SELECT comment_id, comment_text, {LABEL_COLUMNS} FROM talk_comments"
)

PROFILE_COLUMNS = " UNION ALL ".join(f"""
SELECT '{name}' AS column_name, count(*) AS n_rows, count(*) - count({name}) AS n_missing,
    min({size_expr})::BIGINT AS min_value, max({size_expr})::BIGINT AS max_value
FROM talk_comments""" for name, size_expr in _SIZES.items())

LABEL_TOTAL = (
    f"SELECT comment_id, {common_sql.LABEL_TOTAL} AS toxicity FROM talk_comments"
)

LABEL_TOTAL_CHECK = f"""
SELECT stored_total, label_total, count(*) AS n, stored_total IS NOT DISTINCT FROM label_total AS agrees
FROM (SELECT toxicity AS stored_total, {common_sql.LABEL_TOTAL} AS label_total FROM talk_comments)
GROUP BY stored_total, label_total"""

LABEL_CORRELATIONS = " UNION ALL ".join(
    f"""
SELECT '{a}' AS label_a, '{b}' AS label_b, count(*) AS n, nullif(corr({a}, {b}), 'nan') AS corr
FROM talk_comments WHERE {a} IN (0, 1) AND {b} IN (0, 1)"""
    for a in LABELS
    for b in LABELS
)

LABEL_COMBINATIONS = f"""
WITH named AS (
    SELECT concat_ws(',', {", ".join(f"if({label} = 1, '{label}', NULL)" for label in sorted(LABELS))}) AS names,
        {common_sql.LABEL_TOTAL} AS n_labels
    FROM talk_comments WHERE {ALL_RATED})
SELECT if(names = '', 'none', names) AS combination, n_labels, count(*) AS n, n / (SELECT count(*) FROM named) AS share
FROM named GROUP BY names, n_labels"""

TRAIN_TEST_SPLIT = f"SELECT comment_id, {DRAW} AS draw, if(draw < 75, 'train', 'test') AS split FROM talk_comments"

SPLIT_COUNTS = " UNION ALL ".join(
    f"""
SELECT '{label}' AS target, '{split}' AS split, count(*) FILTER ({label} IN (0, 1)) AS n,
    count(*) FILTER ({label} = 1) AS n_positive, count(*) - n AS n_unrated, n_positive / nullif(n, 0) AS positive_share
FROM talk_comments WHERE {DRAW} {condition}"""
    for label in LABELS
    for split, condition in (("train", "< 75"), ("test", ">= 75"))
)

RATER_AGREEMENT = f"""
WITH {common_sql.TARGETS}, {common_sql.rated_labels_cte("(SELECT DISTINCT * FROM comment_ratings)")},
votes AS (SELECT target, id, sum(label) AS p, sum(1 - label) AS q FROM rated GROUP BY ALL HAVING count(*) >= 2)
SELECT target, count(id) AS n_comments, count(*) FILTER (p * q > 0) AS n_disputed,
    coalesce(sum(p), 0)::BIGINT AS n_positive, coalesce(sum(q), 0)::BIGINT AS n_negative,
    1 - (n_positive + n_negative - 1) * sum(p * q / (p + q - 1)) / nullif(n_positive * n_negative, 0) AS alpha
FROM targets LEFT JOIN votes USING (target) GROUP BY target"""
