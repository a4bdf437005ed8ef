"""DuckDB SQL equivalents of the jobs in ``flamewatch.plans.scoring`` that have exact results."""

from flamewatch.plans.common_sql import (
    ALL_RATED,
    DRAW,
    logistic_score_ctes,
    rated_labels_cte,
)

_SCORED = f"""{logistic_score_ctes()}, {rated_labels_cte()},
first_tests AS (
    SELECT pairs.id, trees.*, coalesce(tf, 0) > root_limit AS high
    FROM pairs JOIN deployed_trees AS trees USING (target)
    LEFT JOIN counts ON counts.id = pairs.id AND bucket = root_bucket),
second_tests AS (
    SELECT first_tests.*,
        if(high, high_bucket, low_bucket) IS NOT NULL AND coalesce(tf, 0) > if(high, high_limit, low_limit) AS higher
    FROM first_tests LEFT JOIN counts ON counts.id = first_tests.id AND bucket = if(high, high_bucket, low_bucket)),
tree AS (
    SELECT id, target,
        if(high, 'high', 'low') || if(higher, '_high', '_low') AS leaf,
        if(high, if(higher, score_high_high, score_high_low), if(higher, score_low_high, score_low_low)) AS score,
        (score > 0.5)::INT AS prediction
    FROM second_tests),
models AS (SELECT unnest(['logistic', 'tree']) AS model, target FROM deployed_logistic),
judged AS (
    SELECT 'logistic' AS model, target, id, label, prediction, margin AS value
    FROM logistic JOIN rated USING (id, target)
    UNION ALL
    SELECT 'tree', target, id, label, prediction, score FROM tree JOIN rated USING (id, target))"""

SCORE_DEPLOYED_LOGISTIC = f"WITH {_SCORED} SELECT id AS comment_id, target, margin, score, prediction FROM logistic"

SCORE_DEPLOYED_TREES = (
    f"WITH {_SCORED} SELECT id AS comment_id, target, leaf, score, prediction FROM tree"
)

CONFUSION_MATRIX = f"WITH {_SCORED} SELECT model, target, label, prediction, count(*) AS n FROM judged GROUP BY ALL"

MODEL_ACCURACY = f"""
WITH {_SCORED}
SELECT model, target, count(label) AS n,
    avg((label = prediction)::INT) AS accuracy,
    greatest(avg(label), avg(1 - label)) AS majority_share,
    avg(label) FILTER (prediction = 1) AS precision,
    avg(prediction) FILTER (label = 1) AS recall
FROM models LEFT JOIN judged USING (model, target) GROUP BY ALL"""

ACCURACY = f"SELECT model, target, accuracy FROM ({MODEL_ACCURACY})"

AREA_UNDER_ROC = f"""
WITH {_SCORED},
ranked AS (
    SELECT *, rank() OVER (PARTITION BY model, target ORDER BY value)
        + (count(*) OVER (PARTITION BY model, target, value) - 1) / 2 AS midrank
    FROM judged)
SELECT model, target, count(*) FILTER (label = 1) AS n_positive, count(*) FILTER (label = 0) AS n_negative,
    (avg(prediction) FILTER (label = 1) + avg(1 - prediction) FILTER (label = 0)) / 2 AS auc_hard,
    (avg(midrank) FILTER (label = 1) - (n_positive + 1) / 2) / nullif(n_negative, 0) AS auc_score
FROM models LEFT JOIN ranked USING (model, target) GROUP BY model, target"""

THRESHOLD_SWEEP = f"""
WITH {_SCORED},
thresholds AS (SELECT target, unnest(range(1, 100))::INT AS threshold_pct FROM deployed_logistic),
sweep AS (
    SELECT target, threshold_pct,
        count(*) FILTER (label = 1 AND score > threshold_pct / 100) AS tp,
        count(*) FILTER (label = 0 AND score > threshold_pct / 100) AS fp,
        count(*) FILTER (label = 1) - tp AS fn,
        count(*) FILTER (label = 0) - fp AS tn,
        2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
    FROM thresholds LEFT JOIN (FROM logistic JOIN rated USING (id, target)) USING (target)
    GROUP BY target, threshold_pct)
SELECT *, row_number() OVER (PARTITION BY target ORDER BY f1 DESC, threshold_pct) = 1 AS is_best FROM sweep"""

MULTILABEL_METRICS = f"""
WITH {_SCORED},
whole AS (SELECT * FROM judged WHERE id IN (SELECT comment_id FROM talk_comments WHERE {ALL_RATED})),
by_comment AS (
    SELECT model, count(*) AS n, avg((wrong = 0)::INT) AS exact_match, avg(wrong) / 6 AS hamming_loss
    FROM (SELECT model, id, count(*) FILTER (label <> prediction) AS wrong FROM whole GROUP BY ALL) GROUP BY 1),
by_target AS (
    SELECT model, sum(hits) / greatest(sum(size), 1) AS micro_f1, avg(hits / greatest(size, 1)) AS macro_f1
    FROM (
        SELECT model, target, 2 * sum(label * prediction) AS hits, sum(label + prediction) AS size
        FROM whole GROUP BY ALL)
    GROUP BY 1)
SELECT model, coalesce(n, 0) AS n, exact_match, hamming_loss, micro_f1, macro_f1
FROM (SELECT DISTINCT model FROM models) LEFT JOIN by_comment USING (model) LEFT JOIN by_target USING (model)"""

COMPARE_MODELS = f"""
WITH {_SCORED},
outcomes AS (
    SELECT target, logistic.prediction = label AS a, tree.prediction = label AS b
    FROM rated JOIN logistic USING (id, target) JOIN tree USING (id, target))
SELECT target,
    count(*) FILTER (a AND b) AS both_right,
    count(*) FILTER (a AND NOT b) AS only_logistic,
    count(*) FILTER (b AND NOT a) AS only_tree,
    count(*) FILTER (NOT a AND NOT b) AS both_wrong,
    ['tree', 'tie', 'logistic'][sign(only_logistic - only_tree) + 2] AS winner
FROM deployed_logistic LEFT JOIN outcomes USING (target) GROUP BY target"""

WORST_ERRORS = f"""
WITH {_SCORED}
SELECT target, if(label = 0, 'false_positive', 'false_negative') AS kind,
    row_number() OVER (PARTITION BY target, label ORDER BY if(label = 0, -margin, margin), id)::INT AS rank,
    id AS comment_id, margin, text AS comment_text
FROM logistic JOIN rated USING (id, target) JOIN docs USING (id)
WHERE label <> prediction QUALIFY rank <= 20"""

PAGE_TOXICITY = f"""
WITH {_SCORED}
SELECT page_id, count(DISTINCT id) AS n_comments,
    count(*) FILTER (target = 'toxic' AND prediction = 1) AS n_toxic,
    count(DISTINCT id) FILTER (prediction = 1) AS n_flagged,
    avg(score) FILTER (target = 'toxic') AS mean_score,
    first(id ORDER BY margin DESC, id) FILTER (target = 'toxic') AS worst_comment_id
FROM logistic JOIN talk_comments ON id = comment_id GROUP BY page_id"""

EXPLAIN_FLAGS = f"""
WITH {logistic_score_ctes()},
occurrences AS (SELECT id, term, bucket, count(*)::INT AS n FROM terms JOIN hashed USING (term) GROUP BY ALL),
raising AS (
    SELECT id, target, term, n, n * weight AS contribution, margin
    FROM logistic JOIN occurrences USING (id) JOIN coefficients USING (target, bucket)
    WHERE prediction = 1 AND weight > 0)
SELECT id AS comment_id, target, (row_number() OVER downwards)::INT AS rank, term, n, contribution,
    margin - sum(contribution) OVER downwards AS margin_left
FROM raising
WINDOW downwards AS (PARTITION BY id, target ORDER BY contribution DESC, term)
QUALIFY margin_left + contribution > 0"""

_TRAINING_AND_FEED = f"""
    SELECT {{'comment_id': comment_id, 'is_new': false}} AS id, comment_text AS text
    FROM talk_comments WHERE {DRAW} < 75
    UNION SELECT {{'comment_id': comment_id, 'is_new': true}}, comment_text FROM comment_feed"""

# The isotonic regression fit is the slope of the lower convex hull of the cumulative counts (gift wrapping algorithm).
CALIBRATE_SCORES = f"""
WITH RECURSIVE {logistic_score_ctes(_TRAINING_AND_FEED)}, {rated_labels_cte()},
running AS (
    SELECT rated.target, margin, sum(count(*)) OVER upwards AS x, sum(sum(label)) OVER upwards AS y
    FROM logistic JOIN rated ON rated.id = logistic.id.comment_id AND rated.target = logistic.target
    WHERE NOT logistic.id.is_new GROUP BY 1, 2 WINDOW upwards AS (PARTITION BY rated.target ORDER BY margin)),
hull AS (
    SELECT target, 0::HUGEINT AS x, 0::HUGEINT AS y, NULL::DOUBLE AS value FROM deployed_logistic
    UNION ALL
    SELECT target, running.x, running.y, (running.y - hull.y) / (running.x - hull.x) AS slope
    FROM hull JOIN running USING (target) WHERE running.x > hull.x
    QUALIFY row_number() OVER (PARTITION BY target ORDER BY slope, running.x DESC) = 1),
curve AS (
    SELECT running.target, margin, value
    FROM running ASOF JOIN hull ON running.target = hull.target AND running.x <= hull.x)
SELECT feed.id.comment_id, feed.target, feed.margin, coalesce(
    below.value + (above.value - below.value) * (feed.margin - below.margin) / (above.margin - below.margin),
    below.value, above.value) AS calibrated
FROM (FROM logistic WHERE id.is_new) AS feed
ASOF LEFT JOIN curve AS below ON feed.target = below.target AND feed.margin >= below.margin
ASOF LEFT JOIN curve AS above ON feed.target = above.target AND feed.margin < above.margin"""


def _midrank_expr(keys: str) -> str:
    return f"(rank() OVER (PARTITION BY {keys} ORDER BY margin) + count(*) OVER (PARTITION BY {keys}, margin) / 2)"


# Mann-Whitney U: the number of negatives a positive outranks is its overall midrank minus its midrank among positives.
TERM_BIAS_AUDIT = f"""
WITH {logistic_score_ctes()}, {rated_labels_cte()},
ranked AS (
    SELECT id, target, label, margin, prediction,
        sum(label) OVER (PARTITION BY target) AS positives, sum(1 - label) OVER (PARTITION BY target) AS negatives,
        {_midrank_expr("target")} - {_midrank_expr("target, label")} AS beaten
    FROM logistic JOIN rated USING (id, target)),
uses AS (
    SELECT *, {_midrank_expr("target, term")} - {_midrank_expr("target, term, label")} AS beaten_within
    FROM ranked JOIN (SELECT DISTINCT id, term FROM terms) USING (id))
SELECT target, term, count(*) FILTER (label = 1) AS n_positive, count(*) FILTER (label = 0) AS n_negative,
    count(*) FILTER (label = 0 AND prediction = 1) AS n_false_flags,
    avg(beaten_within) FILTER (label = 1) / nullif(n_negative, 0) AS auc_within,
    1 - avg(beaten - beaten_within) FILTER (label = 0) / nullif(positives - n_positive, 0) AS auc_group_negatives,
    avg(beaten - beaten_within) FILTER (label = 1) / nullif(negatives - n_negative, 0) AS auc_group_positives
FROM uses GROUP BY target, term, positives, negatives"""
