"""End-to-end pipeline from a folder of raw comment files to trained and evaluated classifiers.

Each stage is saved as a table in the output folder. Rerunning an interrupted job builds only the missing tables:

``quarantine``              invalid lines, with the rejection reason
``cleaned``                 each record's cleaned text, hashed term counts and labels, by status
``idf``, ``features``       the IDF weights, and each record's TF-IDF vector
``label_correlations``      the correlation of each label with ``toxic``
``logistic``, ``tree``      a self-contained classifier per model family, with its parameters and test predictions
``report``                  the test metrics of all models
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flamewatch.functions import text
from flamewatch.functions.labels import LABELS
from flamewatch.operators import holdout, ingest
from flamewatch.operators.classifier import save_features
from flamewatch.operators.cleaning import TextCleaner, hash_terms
from flamewatch.operators.concurrency import meanwhile, map_concurrently
from flamewatch.operators.design import Design
from flamewatch.operators.features import IdfWeights
from flamewatch.operators.sampling import with_split
from flamewatch.operators.statistics import label_correlations
from flamewatch.sources.comment_files import VALID, read_records
from flamewatch.sources.storage import Folder, signature
from flamewatch.sources.tables import repartition_small_input

_CONTENT_COLUMNS = ("source_id", "comment_text", *LABELS)


def ingest_files(
    source: Folder,
    output: Folder,
    quoted: bool = False,
    columns: Sequence[str] = _CONTENT_COLUMNS,
) -> DataFrame:
    """Write the ``records`` and ``quarantine`` tables, and return the valid records. Fails if the input has changed."""
    return ingest.store_by_status(
        _load_records(source, output, quoted),
        columns,
        output / "records",
        output / "quarantine",
    )


def featurize_files(
    source: Folder, output: Folder, cleaner: TextCleaner, quoted: bool = False
) -> DataFrame:
    """Save and return one TF-IDF vector per valid record. Label columns are passed through to avoid a join."""
    output.claim(word_lists=cleaner.signature)
    records = repartition_small_input(_load_records(source, output, quoted), source)
    records = records.withColumn(
        "comment_text", F.when(F.col("status") == VALID, F.col("comment_text"))
    )
    term_counts = hash_terms(cleaner.with_terms(records))
    term_counts = term_counts.withColumns(
        {
            "clean_text": text.join_tokens("terms"),
            "row_id": F.monotonically_increasing_id(),
        }
    )
    columns = ["row_id", "source_id", "clean_text", *LABELS, "counts"]
    cleaned_df = ingest.store_by_status(
        term_counts, columns, output / "cleaned", output / "quarantine"
    )
    (output / "idf").store(lambda: IdfWeights.fit(cleaned_df).to_table(output.spark))
    features = IdfWeights.load(output / "idf").weigh(cleaned_df).drop("clean_text")
    (output / "features").write(features.drop("counts"))
    return features


def cleaner_from_files(
    source: Folder, output: Folder, quoted: bool = False
) -> TextCleaner:
    """Build a cleaner from English stop words and lemmas derived from the input, for use without word lists."""
    valid_records = ingest.filter_valid_records(_load_records(source, output, quoted))
    return TextCleaner.english(output.spark).with_lexicon_of(
        valid_records, output / "word_lists"
    )


def correlations_with_toxic(records: DataFrame) -> DataFrame:
    """Return each label's correlation with ``toxic`` as ``(label, n, corr)``, including ``toxic`` itself."""
    correlations = label_correlations(records).filter(F.col("label_a") == "toxic")
    return correlations.select(F.col("label_b").alias("label"), "n", "corr")


def classify_files(
    source: Folder,
    output: Folder,
    cleaner: TextCleaner,
    quoted: bool = False,
    co_labels: bool = False,
) -> DataFrame:
    """Train and evaluate a logistic regression and a depth-2 tree per label, and return the ``report``.

    Records are split by ``source_id``, so duplicates never leak between the training and test sets.
    """
    features = featurize_files(source, output, cleaner, quoted)
    split_df = with_split(features, key="source_id")
    design = Design(co_labels=co_labels)
    evaluators = {"logistic": holdout.assess_logistic, "tree": holdout.assess_trees}

    def train_and_evaluate(family: str) -> DataFrame:
        report = evaluators[family](
            split_df, design, output / family, keys=["row_id", "source_id"]
        )
        columns = (
            F.lit(family).alias("model"),
            "target",
            *holdout.TEST_COLUMNS,
            "auc_hard",
            "train_accuracy",
        )
        return (output / family / "report").store(report.select(*columns))

    def save_correlations_and_feature_artifacts() -> None:
        (output / "label_correlations").write(correlations_with_toxic(features))
        idf = IdfWeights.load(output / "idf")
        for family in evaluators:
            save_features(cleaner, idf, output / family)

    with meanwhile(output.spark, save_correlations_and_feature_artifacts):
        logistic_report, tree_report = map_concurrently(
            output.spark, train_and_evaluate, evaluators
        ).values()
    return (output / "report").store(logistic_report.union(tree_report))


def _load_records(source: Folder, output: Folder, quoted: bool) -> DataFrame:
    output.claim(input=lambda: signature(source.spark, [source.path]), quoting=quoted)
    return read_records(source, quoted)
