"""Test the learned sentence splitter on synthetic text with known sentence boundaries."""

import random

import pytest

from flamewatch.operators.sentences import SentenceSplitter
from flamewatch.plans import text
from flamewatch.sources.storage import Folder
from flamewatch.sources.tables import create_local_df
from tests import brute_force

WORDS = [
    prefix + suffix
    for prefix in ("ba", "do", "ki", "lu", "me", "so")
    for suffix in ("n", "rt", "pel", "go", "ma")
]
NAMES = [
    "Orlan",
    "Petra",
    "Quist",
    "Renko",
    "Tavia",
    "Ulmer",
    "Vesna",
    "Wendt",
    "Yorik",
    "Zelda",
]


def make_texts(seed, n_texts):
    """Generate lists of sentences. About half the sentences contain an abbreviation, an initial or an ordinal."""
    rng = random.Random(seed)

    def make_sentence():
        words = rng.choices(WORDS, k=rng.randint(4, 12))
        name = rng.choice(NAMES)
        words[2:2] = rng.choice(
            [
                ["e.g."],
                ["approx."],
                ["Dr.", name],
                ["J.", name],
                ["12."],
                [],
                [],
                [],
                [],
                [],
            ]
        )
        return " ".join([words[0].title(), *words[1:]]) + rng.choice(
            [".", ".", ".", "!", "?", " etc."]
        )

    return [[make_sentence() for _ in range(rng.randint(1, 5))] for _ in range(n_texts)]


def make_comments(spark, texts):
    return create_local_df(
        spark, enumerate(texts), "comment_id int, comment_text string"
    )


def group_by_comment(sentences_df):
    sentences_by_id = {}
    for row in sorted(sentences_df.collect()):
        assert row.position == len(sentences_by_id.setdefault(row.comment_id, []))
        sentences_by_id[row.comment_id].append(row.sentence)
    return sentences_by_id


@pytest.fixture(scope="module")
def splitter(spark, tmp_path_factory):
    boilerplate = ["Ban dort stop. Kin lugo mema."] * 200
    folder = Folder(spark, str(tmp_path_factory.mktemp("splitter")))
    SentenceSplitter.fit(
        make_comments(spark, [*map(" ".join, make_texts(1, 400)), *boilerplate]), folder
    )
    return SentenceSplitter.load(folder)


def test_learns_abbreviations_despite_repeated_boilerplate(splitter):
    assert {row.word for row in splitter.abbreviations.collect()} == {
        "e.g",
        "approx",
        "dr",
        "j",
        "etc",
    }


def test_names_are_not_learned_as_sentence_starters(splitter):
    sentence_starters = {row.word for row in splitter.openers.collect()}
    assert sentence_starters >= set(WORDS)
    assert sentence_starters.isdisjoint(name.lower() for name in NAMES)


def test_splits_held_out_texts_at_true_boundaries(spark, splitter):
    held_out = make_texts(2, 200)
    assert group_by_comment(
        splitter.split(make_comments(spark, map(" ".join, held_out)))
    ) == dict(enumerate(held_out))


def test_splits_edge_case_texts(spark, splitter):
    texts = [
        None,
        " \n",
        ' "Ban kin." Dort (lugo!)\nSon... ban... Kin ',
        "ban e.g.\N{NO-BREAK SPACE} kin. dort",
        ". ?",
    ]
    assert group_by_comment(splitter.split(make_comments(spark, texts))) == {
        2: ['"Ban kin."', "Dort (lugo!)", "Son... ban...", "Kin"],
        3: ["ban e.g.\N{NO-BREAK SPACE} kin.", "dort"],
        4: [".", "?"],
    }


@pytest.mark.parametrize("tables", ["odd_dir", "empty_dir", "small_dir"])
def test_job_preserves_all_words_in_order(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    comments = brute_force.query(
        data_dir, "FROM talk_comments WHERE comment_text IS NOT NULL"
    ).to_pylist()
    expected = {
        row["comment_id"]: row["comment_text"].split()
        for row in comments
        if row["comment_text"].split()
    }
    by_comment = group_by_comment(text.split_sentences_learned(spark, data_dir))
    assert {
        comment_id: " ".join(sentences).split()
        for comment_id, sentences in by_comment.items()
    } == expected
    assert all(
        sentence and sentence == sentence.strip()
        for sentences in by_comment.values()
        for sentence in sentences
    )
