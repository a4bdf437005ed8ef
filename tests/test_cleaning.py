"""Text cleaning and hashing match the Python reference and MLlib, for both broadcast and join lookups."""

import random
import sys
import unicodedata

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from flamewatch.functions import kernels, text
from flamewatch.functions.columns import apply_batch_kernel
from flamewatch.operators import cleaning
from flamewatch.operators.cleaning import TextCleaner, hash_terms
from flamewatch.operators.lexicon import build_lexicon
from flamewatch.sources.tables import create_local_df
from tests import brute_force, tables

STOP_WORDS = ["you", "are", "an", "it", "is", "the", "and", "of", "don't", "a", "Go"]
LEMMAS = {"cats": "cat", "pages": "page", "geese": "goose", "boxes": "box"}
WORD_LISTS = (
    pa.array(STOP_WORDS),
    pa.array(list(LEMMAS)),
    pa.array(list(LEMMAS.values())),
)
TRICKY_TEXTS = st.lists(st.sampled_from([*STOP_WORDS, *LEMMAS, *" \n\x1c,.'-ΣAé"])).map(
    "".join
)


@pytest.fixture(params=["broadcast", "join"])
def cleaner(spark, request):
    stop_words_df = create_local_df(
        spark, [(word,) for word in STOP_WORDS * 2], "word string"
    )
    lexicon_df = create_local_df(spark, LEMMAS.items(), "form string, lemma string")
    return TextCleaner(
        stop_words_df,
        lexicon_df,
        max_broadcast_words=100 if request.param == "broadcast" else 2,
    )


def make_comments(spark, texts):
    return create_local_df(
        spark, enumerate(texts), "id int, comment_text string"
    ).repartition(3)


def collect_sorted(df, column):
    return [row[column] for row in sorted(df.collect(), key=lambda row: row.id)]


def test_cleans_known_examples(spark, cleaner):
    examples = {
        "you are an idiot!": ["idiot"],
        "it is you, the cats.": ["you", "cat"],
        "Go don't re-edit ... PAGES": ["go", "reedit", "page"],
        "the and of": [],
        None: [],
        "«été» 100%": ["«été»", "100"],
        "geese boxes running geese": ["goose", "box", "running", "goose"],
        "ΟΔΟΣ ΣΟΣ. İZ": ["οδος", "σος", "i\N{COMBINING DOT ABOVE}z"],
    }
    assert collect_sorted(
        cleaner.with_terms(make_comments(spark, examples)), "terms"
    ) == list(examples.values())


def test_cleaning_matches_python_for_all_assigned_unicode_characters(spark, cleaner):
    characters = [
        c
        for c in map(chr, range(sys.maxunicode + 1))
        if unicodedata.category(c) not in ("Cn", "Co", "Cs")
    ]
    texts = [
        " ".join(f"x{c}y" for c in characters[start : start + 500])
        for start in range(0, len(characters), 500)
    ]
    expected = [brute_force.clean(comment, STOP_WORDS, LEMMAS) for comment in texts]
    assert (
        collect_sorted(cleaner.with_terms(make_comments(spark, texts)), "terms")
        == expected
    )


def test_preserves_duplicate_rows(spark, cleaner):
    duplicates_df = create_local_df(spark, [("the cats",)] * 3, "comment_text string")
    assert [tuple(row) for row in cleaner.with_terms(duplicates_df).collect()] == [
        ("the cats", ["cat"])
    ] * 3


@pytest.mark.parametrize("num_features", [1000, 2**18])
def test_term_counts_match_hashing_tf(spark, cleaner, num_features):
    rng = random.Random(1)
    words = [
        "".join(rng.choices("abcé語😡", k=length))
        for length in [*range(1, 200), 5000, 5001]
    ]
    df = make_comments(spark, [*tables.TEXTS, " ".join(words), *words])
    expected = collect_sorted(
        hash_terms(cleaner.with_terms(df), num_features), "counts"
    )
    assert (
        collect_sorted(cleaner.with_counts(df, num_features=num_features), "counts")
        == expected
    )


@pytest.mark.parametrize(("max_broadcast_words", "rows_joined"), [(20, []), (2, [3])])
def test_large_lexicon_is_joined_only_to_rows_with_rare_forms(
    spark, monkeypatch, max_broadcast_words, rows_joined
):
    join_row_counts = []
    replace_by_join = cleaning._replace_by_join

    def spy_replace_by_join(df, *args):
        join_row_counts.append(df.count())
        return replace_by_join(df, *args)

    monkeypatch.setattr(cleaning, "_replace_by_join", spy_replace_by_join)
    lemmas = LEMMAS | {f"unused{n}s": f"unused{n}" for n in range(50)}
    lexicon_df = create_local_df(spark, lemmas.items(), "form string, lemma string")
    cleaner = TextCleaner(
        create_local_df(spark, [("the",)], "word string"),
        lexicon_df,
        max_broadcast_words,
    )
    texts = (
        ["the Cats, pages and dogs"] * 40
        + ["geese chase cats, geese!"] * 2
        + ["boxes", "the", None]
    )
    expected = [brute_force.clean(comment, ["the"], lemmas) for comment in texts]
    assert (
        collect_sorted(cleaner.with_terms(make_comments(spark, texts)), "terms")
        == expected
    )
    assert join_row_counts == rows_joined


def test_murmur3_maps_terms_to_known_buckets():
    assert (
        kernels.murmur3(pa.array(["skipped", "cat", "idiot", "été"])[1:]) % 1000
    ).tolist() == [451, 96, 461]


@given(st.lists(st.none() | TRICKY_TEXTS), st.integers(0, 3))
def test_cleaning_kernels_match_python_on_sliced_batches(texts, offset):
    expected = [
        brute_force.clean(comment, STOP_WORDS, LEMMAS) for comment in texts[offset:]
    ]
    for string_type in (pa.string(), pa.large_string()):
        batch = pa.array(texts, string_type)[offset:]
        assert kernels.clean_terms(batch, WORD_LISTS).to_pylist() == expected
        vectors = kernels.count_terms(batch, WORD_LISTS, 7).to_pylist()
        assert [sum(vector["values"]) for vector in vectors] == list(map(len, expected))


def test_kernel_batch_size_is_bounded_without_splitting_documents(spark):
    def get_batch_bytes(texts):
        return pa.repeat(texts.nbytes, len(texts))

    lengths = [700_000 if n == 7 else 20_000 + n for n in range(100)]
    df = create_local_df(spark, enumerate(lengths), "id int, n int").selectExpr(
        "id", "repeat('cat ', n) AS text"
    )
    batch_sizes = collect_sorted(
        df.select(
            "id", apply_batch_kernel(get_batch_bytes, LongType(), "text").alias("size")
        ),
        "size",
    )
    assert max(batch_sizes) < 3_000_000
    counts = collect_sorted(
        TextCleaner.english(spark).with_counts(df, "text").drop("text"), "counts"
    )
    assert [vector.values.tolist() for vector in counts] == [[n] for n in lengths]


def test_english_cleaner_needs_no_word_lists(spark):
    cleaned_df = TextCleaner.english(spark).with_terms(
        make_comments(spark, ["You are the cats!"])
    )
    assert cleaned_df.first().terms == ["cats"]


def test_cleaner_save_load_round_trip(spark, cleaner, folder):
    cleaner.save(folder)
    assert TextCleaner.load(folder).with_terms(
        make_comments(spark, ["the geese"])
    ).first().terms == ["goose"]


def test_lexicon_prefers_listed_then_shortest_then_first_lemma(spark):
    nouns_df = create_local_df(spark, tables.EDGE_CASES["base_nouns"], "noun string")
    irregular_df = create_local_df(
        spark, tables.EDGE_CASES["irregular_nouns"], "form string, lemma string"
    )
    rows = build_lexicon(nouns_df, irregular_df).collect()
    lemmas = {row.form: row.lemma for row in rows}
    assert len(lemmas) == len(rows)
    assert [lemmas[form] for form in ("geese", "mice", "cats")] == [
        "goose",
        "mouse",
        "cat",
    ]
    assert [lemmas[form] for form in ("boxes", "glasses", "ladies", "women")] == [
        "box",
        "glass",
        "lady",
        "woman",
    ]
    assert "news" not in lemmas


def test_splits_text_into_sentences(spark):
    examples = {
        "go away. stop it! why?": ["go away.", "stop it!", "why?"],
        " a\nb.\N{NO-BREAK SPACE} . c.d \n": ["a\nb.", ".", "c.d"],
        "a" + " " * 200_000 + "b": ["a" + " " * 200_000 + "b"],
        " \x1f": [],
        None: [],
    }
    sentences_df = make_comments(spark, examples).withColumn(
        "pieces", text.sentences(F.col("comment_text"))
    )
    assert collect_sorted(sentences_df, "pieces") == list(examples.values())
