"""Unsupervised sentence boundary detection, trained on the corpus itself.

This follows Kiss and Strunk, "Unsupervised Multilingual Sentence Boundary Detection" (2006). An
abbreviation is a short word that rarely occurs without a trailing period. A period after an
abbreviation, an initial, a number or an ellipsis ends a sentence only if an opener follows: a
capitalised word that is usually lower case when it occurs mid-sentence in the corpus.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flamewatch.functions import text
from flamewatch.functions.text import NON_WHITESPACE_PATTERN, WHITESPACE_PATTERN
from flamewatch.sources.storage import Folder

# Expected fraction of an abbreviation's occurrences that have a trailing period.
_ABBREVIATION_RATE = 0.95
_SALTS = 16

_STOP_MARKS = ".!?…"
_CLOSING_MARKS = "\"')]}»”’"
_STOP = f"[{_STOP_MARKS}][{re.escape(_CLOSING_MARKS)}]{{0,3}}"
# Matches from a token's first letter or digit to its last: ``e.g`` in ``(e.g.,``.
_WORD_PATTERN = r"[\p{L}\p{N}](?:.*[\p{L}\p{N}\p{M}])?"
_INITIAL_OR_NUMBER = r"^(\p{L}|\p{N}[\p{N}.,]*)$"


@dataclass(frozen=True)
class SentenceSplitter:
    """Splits text using lower-case lookup tables: ``abbreviations(word)`` (no trailing period) and ``openers(word)``."""

    abbreviations: DataFrame
    openers: DataFrame

    @classmethod
    def fit(
        cls, df: DataFrame, folder: Folder, text_col: str = "comment_text"
    ) -> SentenceSplitter:
        """Learn both lookup tables in one pass over the texts and save them in ``folder``."""
        usage_df = (folder / "usage").store(_count_usage(df, text_col))
        abbreviations_df = (folder / "abbreviations").store(
            _find_abbreviations(usage_df)
        )
        return cls(
            abbreviations_df, (folder / "openers").store(_find_openers(usage_df))
        )

    @classmethod
    def load(cls, folder: Folder) -> SentenceSplitter:
        """Load a splitter saved by ``fit``."""
        return cls((folder / "abbreviations").read(), (folder / "openers").read())

    def split(
        self, df: DataFrame, key: str = "comment_id", text_col: str = "comment_text"
    ) -> DataFrame:
        """Split texts into ``(key, position, sentence)`` rows, dropping only the whitespace around sentences.

        Texts are split at every candidate boundary, then segments are merged where the lookup tables rule
        the boundary out. The tables grow with the vocabulary, so they are joined without a broadcast hint:
        Spark broadcasts them while they are small, and otherwise salting reduces skew from common words.
        """
        segments = F.split(
            text.trim_whitespace(text.null_to_empty(text_col)),
            rf"(?={WHITESPACE_PATTERN})(?<={_STOP})",
        )
        first_token = F.regexp_extract("piece", rf"{NON_WHITESPACE_PATTERN}+", 0)
        last_token = F.regexp_extract(
            "piece", rf"(?s)\A(?:.*{WHITESPACE_PATTERN})?({NON_WHITESPACE_PATTERN}+)", 1
        )
        segments_df = (
            df.select(key, F.posexplode(segments).alias("index", "piece"))
            .filter(F.col("piece") != "")
            .withColumns({"first": _extract_word(first_token), "last": last_token})
            .withColumns(
                {
                    "first_word": F.lower("first"),
                    "last_word": F.lower(_extract_word(F.col("last"))),
                }
            )
            .withColumn("salt", F.pmod(F.hash(key, "index"), _SALTS))
            .join(
                _salted_lookup(self.openers, "first_word", "is_opener"),
                ["first_word", "salt"],
                "left",
            )
            .join(
                _salted_lookup(self.abbreviations, "last_word", "is_abbreviation"),
                ["last_word", "salt"],
                "left",
            )
        )

        last_token = F.col("last")
        window = Window.partitionBy(key).orderBy("index")
        is_nonbreaking_prefix = F.isnotnull("is_abbreviation") | F.col(
            "last_word"
        ).rlike(_INITIAL_OR_NUMBER)
        may_continue = (
            is_nonbreaking_prefix & last_token.rlike(r"[\p{L}\p{N}\p{M}]\.$")
        ) | last_token.rlike(r"(\.{3}|…)$")
        starts_with_opener = F.isnotnull("is_opener") & _is_capitalised(F.col("first"))
        starts_sentence = ~F.lag("may_go_on", default=False).over(window) | F.col(
            "opens"
        )
        sentence = F.array_join(
            F.sort_array(F.collect_list(F.struct("index", "piece")))["piece"], ""
        )
        return (
            segments_df.select(
                key,
                "index",
                "piece",
                may_continue.alias("may_go_on"),
                starts_with_opener.alias("opens"),
            )
            .withColumn("starts", starts_sentence.cast("int"))
            .withColumn("position", (F.sum("starts").over(window) - 1).cast("int"))
            .groupBy(key, "position")
            .agg(
                F.regexp_replace(sentence, rf"\A{WHITESPACE_PATTERN}+", "").alias(
                    "sentence"
                )
            )
        )


def _count_usage(df: DataFrame, text_col: str) -> DataFrame:
    """Compute trailing-period and capitalisation statistics for each word.

    ``with_period`` and ``without_period`` are approximate distinct counts of the following token rather than
    occurrence counts, so heavily duplicated boilerplate has the same weight as text that appears once.
    """
    token, word = F.col("token"), F.col("core")
    neighbours = F.arrays_zip(
        F.array_prepend("tokens", "."), "tokens", F.slice("tokens", 2, F.size("tokens"))
    )
    starts_sentence = F.right(
        F.rtrim("previous", F.lit(_CLOSING_MARKS)), F.lit(1)
    ).isin(*_STOP_MARKS)
    token_stats_df = (
        df.select(text.tokens(text_col).alias("tokens"))
        .select(F.inline(neighbours).alias("previous", "token", "next"))
        .groupBy("token")
        .agg(
            F.approx_count_distinct("next", 0.15).alias("n_followed"),
            F.count_if(starts_sentence).alias("n_first"),
            (F.count("*") - F.count_if(starts_sentence)).alias("n_within"),
        )
    )
    has_period = token.contains(F.concat(word, F.lit(".")))

    def sum_if(condition: Column, count_col: str) -> Column:
        return F.sum(F.when(condition, F.col(count_col)).otherwise(0))

    return (
        token_stats_df.withColumn("core", _extract_word(token))
        .filter(word.rlike(r"\p{L}"))
        .groupBy(F.lower(word).alias("word"))
        .agg(
            sum_if(has_period, "n_followed").alias("with_period"),
            sum_if(~has_period, "n_followed").alias("without_period"),
            sum_if(_is_capitalised(word), "n_first").alias("opening"),
            sum_if(_is_capitalised(word), "n_within").alias("capitalised"),
            sum_if(~_is_capitalised(word), "n_within").alias("lower_case"),
        )
    )


def _find_abbreviations(usage_df: DataFrame) -> DataFrame:
    """Find words whose trailing period is more likely to mark an abbreviation than the end of a sentence.

    ``evidence`` is a log-likelihood ratio. It must exceed a threshold that increases with word length.
    """
    word, rate = F.col("word"), F.col("rate")
    base_rate = (F.sum("with_period") + 1) / (
        F.sum("with_period") + F.sum("without_period") + 2
    )
    period_llr = F.log(_ABBREVIATION_RATE / rate)
    no_period_llr = F.log((1 - _ABBREVIATION_RATE) / (1 - rate))
    total_llr = (
        F.col("with_period") * period_llr + F.col("without_period") * no_period_llr
    )
    word_length = F.length(F.replace(word, F.lit(".")))
    scored_df = usage_df.withColumn("rate", usage_df.agg(base_rate).scalar()).select(
        word, total_llr.alias("evidence")
    )
    return scored_df.filter(F.col("evidence") > 2 * word_length + 2)


def _find_openers(usage_df: DataFrame) -> DataFrame:
    """Find words that start sentences but are mostly lower case elsewhere, so capitalisation signals a boundary."""
    return usage_df.filter("opening > 0 AND lower_case > capitalised").select("word")


def _extract_word(token: Column) -> Column:
    return F.regexp_extract(token, _WORD_PATTERN, 0)


def _is_capitalised(word: Column) -> Column:
    return word.rlike(r"^\p{Lu}")


def _salted_lookup(words_df: DataFrame, word_col: str, flag_col: str) -> DataFrame:
    salts = F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))).alias("salt")
    return words_df.select(
        F.col("word").alias(word_col), F.lit(True).alias(flag_col), salts
    )
