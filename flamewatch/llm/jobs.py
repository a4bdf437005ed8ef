"""Jobs that run each operator with its production settings on a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flamewatch.llm.centroids import cluster_vectors
from flamewatch.llm.collocations import get_top_collocations
from flamewatch.llm.decontamination import build_contamination_report
from flamewatch.llm.language import fit_languages, with_language
from flamewatch.llm.main_text import fit_block_weights, with_main_text
from flamewatch.llm.nearest import quantize_vector, top_inner_products
from flamewatch.llm.packing import count_shards, cut_into_pieces, place_pieces
from flamewatch.llm.phrases import find_frequent_phrases
from flamewatch.llm.quality import fit_quality, with_quality
from flamewatch.llm.repeats import find_repeated_spans
from flamewatch.llm.simhash import find_near_duplicate_groups
from flamewatch.llm.token_counts import read_unigram_scores, with_token_counts
from flamewatch.llm.toxicity import fit_toxicity, with_toxicity
from flamewatch.llm.word_repeats import remove_repeated_windows
from flamewatch.sources.storage import Folder
from flamewatch.sources.tables import repartition_small_input, table_path

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3
REPEAT_BYTES = 50
REPEAT_WORDS = 50
SEQUENCE_TOKENS = 4096
END_ID = 2
PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "piece_bpe_32k.model"
TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.7

PIECE_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "ids_crc32",
    "doc_tokens",
    "sequence_id",
    "offset",
)


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all columns of a Parquet table."""
    return spark.read.parquet(table_path(data_dir, table_name))


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"pass tokenizer_dir, or set TOKENIZER_DIR to the folder that holds {name}"
        )
    return os.path.join(directory, name)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        _read_repartitioned(spark, data_dir, "documents"),
        SHINGLE_WORDS,
        MAX_BIT_DISTANCE,
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document chunks into training sequences, returning each chunk's position and token id checksum."""
    docs = _read_repartitioned(spark, data_dir, "documents")
    chunks = cut_into_pieces(
        docs,
        resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir),
        END_ID,
        SEQUENCE_TOKENS,
    )
    chunk_checksums = chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return place_pieces(chunk_checksums, count_shards(docs), SEQUENCE_TOKENS).select(
        *PIECE_COLUMNS
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's pre-tokens, and its tokens under the most likely unigram segmentation."""
    scores = read_unigram_scores(
        resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    )
    return with_token_counts(
        _read_repartitioned(spark, data_dir, "documents"), scores
    ).select("doc_id", "n_pretokens", "n_tokens")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many bytes of each document duplicate an earlier one, with a checksum of the deduplicated text."""
    return find_repeated_spans(read(spark, data_dir, "documents"), REPEAT_BYTES).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbors by inner product for each embedding whose id is a multiple of 100."""
    vectors = read(spark, data_dir, "embeddings").select(
        "vec_id", quantize_vector(F.col("embedding"), 1024).alias("vector")
    )
    return top_inner_products(vectors.filter(F.col("vec_id") % 100 == 0), vectors, k=10)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text using a block classifier trained on the pages' own markup."""
    extracted = with_main_text(
        _read_repartitioned(spark, data_dir, "pages"),
        fit_block_weights(read(spark, data_dir, "pages")),
    )
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on 75% of the labels."""
    docs = _read_repartitioned(spark, data_dir, "documents")
    is_held_out = _in_fold(2, of=4)
    scored = with_quality(
        docs, fit_quality(docs, read(spark, data_dir, "labels").filter(~is_held_out))
    )
    return _select_predictions(scored, is_held_out, F.col("quality"), QUALITY_THRESHOLD)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items that contaminate each document, allowing one edit per 10 characters."""
    return build_contamination_report(
        _read_repartitioned(spark, data_dir, "documents"),
        read(spark, data_dir, "benchmark"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on 80% of the labels."""
    docs = _read_repartitioned(spark, data_dir, "documents")
    is_held_out = _in_fold(0, of=5)
    scored = with_toxicity(
        docs, fit_toxicity(docs, read(spark, data_dir, "labels").filter(~is_held_out))
    )
    return _select_predictions(
        scored, is_held_out, F.col("toxicity"), TOXICITY_THRESHOLD
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on two thirds of the documents."""
    docs = _read_repartitioned(spark, data_dir, "documents")
    is_held_out = _in_fold(1, of=3)
    predictions = with_language(docs, fit_languages(docs.filter(~is_held_out)))
    return predictions.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
    )


def repeated_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 50-word windows seen in an earlier document, and checksum the remaining text."""
    deduplicated = remove_repeated_windows(
        read(spark, data_dir, "documents").select("doc_id", "text"), REPEAT_WORDS
    )
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"[\t-\r ]{2,}|[\t-\r]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 bigram and trigram collocations per language, ranked by association score."""
    counts = find_frequent_phrases(
        _read_repartitioned(spark, data_dir, "documents"), max_words=3, min_count=10
    )
    return get_top_collocations(counts, top=2000, absorb_pct=50)


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each embedding to one of 40 clusters, with per-cluster and total inertia and a centroid checksum."""
    vectors = read(spark, data_dir, "embeddings").select(
        "vec_id", quantize_vector(F.col("embedding"), 256).alias("vector")
    )
    clustering = cluster_vectors(vectors, width=64, k=40, rounds=5, seed=2)
    cluster_stats = clustering.clusters().select(
        "cluster",
        F.col("inertia").try_cast("long").alias("cluster_inertia"),
        F.sum("inertia").over(Window.partitionBy()).try_cast("long").alias("inertia"),
        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias(
            "centroid_sha256"
        ),
    )
    joined = clustering.assignments.join(F.broadcast(cluster_stats), "cluster", "left")
    return joined.select(*clustering.assignments.columns, *cluster_stats.columns[1:])


def _read_repartitioned(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    return repartition_small_input(
        read(spark, data_dir, table_name),
        Folder(spark, table_path(data_dir, table_name)),
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _select_predictions(
    scored: DataFrame, is_held_out: Column, score: Column, threshold: float
) -> DataFrame:
    predicted = (score >= threshold).cast("int")
    return scored.select(
        "doc_id",
        is_held_out.alias("held_out"),
        score.alias("score"),
        predicted.alias("predicted"),
    )
