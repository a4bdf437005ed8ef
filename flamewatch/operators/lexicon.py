"""Build the lexicon, a lookup table from inflected nouns to their lemmas."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flamewatch.functions.columns import nested_literal

# Maps each English plural suffix to its singular ending.
SUFFIX_RULES = {
    "s": "",
    "ses": "s",
    "xes": "x",
    "zes": "z",
    "ches": "ch",
    "shes": "sh",
    "men": "man",
    "ies": "y",
}


def build_lexicon(base_nouns_df: DataFrame, irregular_nouns_df: DataFrame) -> DataFrame:
    """Return exactly one ``(form, lemma, origin)`` row for each word form that differs from its lemma.

    Lemmas from ``irregular_nouns_df(form, lemma)`` take precedence over the suffix rules, whose results must be
    in ``base_nouns_df(noun)``. Ties are broken by shortest lemma, then by code point order.

    The rules are applied in reverse to generate each noun's plurals. The lexicon therefore depends only
    on the word lists: it does not grow with the corpus, and it covers unseen words.
    """
    noun, ending = F.col("noun"), F.col("ending")
    rules = nested_literal({"": "", **SUFFIX_RULES}, "map<string,string>")
    plural = F.concat(F.left(noun, F.length(noun) - F.length(ending)), "suffix")
    regular_df = (
        base_nouns_df.select(noun, F.explode(rules).alias("suffix", "ending"))
        .filter(noun.endswith(ending))
        .select(plural.alias("form"), noun.alias("lemma"), F.lit(True).alias("by_rule"))
    )
    irregular_df = irregular_nouns_df.filter(F.isnotnull("lemma")).select(
        "form", "lemma", F.lit(False).alias("by_rule")
    )

    best_candidate = F.min(F.struct("by_rule", F.length("lemma"), "lemma")).alias(
        "best"
    )
    origin = (
        F.when(F.col("best.by_rule"), "suffix").otherwise("irregular").alias("origin")
    )
    lexicon_df = (
        regular_df.unionByName(irregular_df)
        .groupBy("form")
        .agg(best_candidate)
        .select("form", "best.lemma", origin)
    )
    return lexicon_df.filter(F.col("form") != F.col("lemma"))
