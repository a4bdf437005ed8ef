"""Jobs that run the text cleaning stages on the labeled corpus and profile its vocabulary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flamewatch.functions import text
from flamewatch.functions.columns import stack_rows
from flamewatch.functions.vectors import format_as_csv
from flamewatch.operators import vocabulary
from flamewatch.operators.cleaning import STAGES
from flamewatch.operators.features import IdfWeights
from flamewatch.operators.sentences import SentenceSplitter
from flamewatch.plans.inputs import Inputs
from flamewatch.sources.tables import create_local_df


def lowercase_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase each comment; null text becomes an empty string."""
    return (
        Inputs(spark, data_dir)
        .table()
        .select("comment_id", text.lowercase("comment_text").alias("lower_text"))
    )


def split_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each comment into ordered sentences, on whitespace after ``.``, ``!`` or ``?``."""
    sentences = F.posexplode(text.sentences("comment_text")).alias(
        "position", "sentence"
    )
    return Inputs(spark, data_dir).texts().select("comment_id", sentences)


def split_sentences_learned(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Learn abbreviations and sentence starters from the corpus, then split comments at sentence boundaries."""
    inputs = Inputs(spark, data_dir)
    comments = inputs.texts()
    return SentenceSplitter.fit(
        comments, inputs.output("split_sentences_learned", output)
    ).split(comments)


def tokenize_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase each comment and split it on whitespace into ordered tokens."""
    tokens = F.posexplode(text.tokens(text.lowercase("comment_text"))).alias(
        "position", "token"
    )
    return Inputs(spark, data_dir).texts().select("comment_id", tokens)


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove stop words from each comment's tokens."""
    return _cleaning_stages(spark, data_dir, until="stop_words").select(
        "comment_id",
        text.join_tokens("stop_words").alias("kept_text"),
        F.size("stop_words").alias("n_kept"),
        (F.size("tokens") - F.size("stop_words")).alias("n_removed"),
    )


def strip_punctuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip punctuation from the tokens left after stop word removal, and drop any that become empty."""
    return _cleaning_stages(spark, data_dir, until="punctuation").select(
        "comment_id",
        text.join_tokens("punctuation").alias("stripped_text"),
        F.size("punctuation").alias("n_tokens"),
        (F.size("stop_words") - F.size("punctuation")).alias("n_emptied"),
    )


def drop_empty_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tokens that are non-empty after stripping punctuation, with their positions."""
    tokens = F.posexplode(text.drop_empty(text.strip_punctuation("stop_words"))).alias(
        "position", "token"
    )
    return _cleaning_stages(spark, data_dir, until="stop_words").select(
        "comment_id", tokens
    )


def build_lemma_lexicon(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and save a lexicon of the corpus's word forms that differ from their lemma, with their frequencies."""
    inputs = Inputs(spark, data_dir)
    lexicon = inputs.lexicon().join(
        vocabulary.count_forms(inputs.texts(), inputs.cleaner), "form"
    )
    return (inputs.output("build_lemma_lexicon", output) / "lexicon").store(lexicon)


def lemmatize_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each token with its position and noun lemma."""
    pairs = F.posexplode(F.arrays_zip("punctuation", "lemmas")).alias(
        "position", "pair"
    )
    tokens = _cleaning_stages(spark, data_dir, until="lemmas").select(
        "comment_id", pairs
    )
    return tokens.selectExpr(
        "comment_id", "position", "pair.punctuation AS token", "pair.lemmas AS lemma"
    )


def join_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each comment's cleaned tokens into a single string."""
    return (
        Inputs(spark, data_dir)
        .terms()
        .select("comment_id", text.join_tokens("terms").alias("clean_text"))
    )


def clean_comments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply all cleaning stages to every comment, and save the result."""
    inputs = Inputs(spark, data_dir)
    columns = text.join_tokens("terms").alias("clean_text"), F.size("terms").alias(
        "n_tokens"
    )
    cleaned = inputs.terms().select("comment_id", *columns)
    return (inputs.output("clean_comments", output) / "cleaned").store(cleaned)


def lemmatize_from_corpus(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and save a lexicon from the corpus vocabulary, and use it to clean the corpus and the feed."""
    inputs = Inputs(spark, data_dir)
    cleaner = inputs.corpus_cleaner(inputs.output("lemmatize_from_corpus", output))
    corpus = inputs.texts().select(
        F.lit("corpus").alias("source"), "comment_id", "comment_text"
    )
    changed = F.filter(
        F.zip_with("punctuation", "lemmas", lambda token, lemma: token != lemma),
        lambda is_changed: is_changed,
    )
    return cleaner.with_stages(
        corpus.union(inputs.new_comments().select(F.lit("feed"), "*"))
    ).select(
        "source",
        "comment_id",
        text.join_tokens("lemmas").alias("clean_text"),
        F.size("lemmas").alias("n_tokens"),
        F.size(changed).alias("n_changed"),
    )


def preview_stages(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the output of each stage, from lowercasing to features, for the first ``n`` comments."""
    inputs = Inputs(spark, data_dir)
    idf = IdfWeights.fit(inputs.counts())
    first_rows = (
        inputs.table()
        .select("comment_id", "comment_text")
        .orderBy("comment_id")
        .take(n)
    )
    preview = create_local_df(
        spark, first_rows, "comment_id bigint, comment_text string"
    )
    transformed = idf.weigh(
        inputs.cleaner.with_counts(inputs.cleaner.with_stages(preview))
    )
    lower_text = text.lowercase("comment_text")
    stage_cols = {
        "lower": lower_text,
        "sentences": F.array_join(text.sentences(lower_text), "|"),
        **{stage: text.join_tokens(stage) for stage in STAGES},
        "features": format_as_csv("features", idf.num_features),
    }
    return transformed.select(
        "comment_id",
        stack_rows(
            {"stage": stage, "value": value} for stage, value in stage_cols.items()
        ),
    )


def cleaning_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens, distinct tokens and empty comments after each cleaning stage."""
    return vocabulary.stage_counts(_cleaning_stages(spark, data_dir, until="lemmas"))


def top_terms_per_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 20 cleaned terms with the highest lift for each label."""
    return vocabulary.top_terms(Inputs(spark, data_dir).terms())


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cleaned vocabulary size, overall and per label, to choose the number of hash buckets."""
    return vocabulary.approx_vocabulary_size(Inputs(spark, data_dir).terms())


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stop word candidates: terms that each account for at least 0.1% of the cleaned corpus."""
    return vocabulary.approx_frequent_terms(Inputs(spark, data_dir).terms())


def _cleaning_stages(spark: SparkSession, data_dir: str, until: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return inputs.cleaner.with_stages(inputs.texts(), until=until)
