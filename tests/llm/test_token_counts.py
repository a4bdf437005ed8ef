"""Tests comparing token counts with a per-word Viterbi search and with the ``tokenizers`` unigram model."""

import base64
import random
import tracemalloc

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from flamewatch.llm import jobs, token_counts
from flamewatch.llm.token_counts import read_unigram_scores, with_token_counts
from tests.llm import corpus


def viterbi_counts(text, scores):
    vocab = {bytes([byte]): min(scores.values()) - 10 for byte in range(256)}
    vocab |= {piece.encode(): score for piece, score in scores.items()}
    words = text.encode().split(b" ") if text else []
    max_piece_len = max(map(len, vocab))
    n_tokens = 0
    for word in (b" " + word for word in words):
        best = [(0, 0)]
        for end in range(1, len(word) + 1):
            starts = [
                start
                for start in range(max(end - max_piece_len, 0), end)
                if word[start:end] in vocab
            ]
            best.append(
                min(
                    (best[start][0] - vocab[word[start:end]], best[start][1] + 1)
                    for start in starts
                )
            )
        n_tokens += best[-1][1]
    return len(words), n_tokens


def actual_counts(docs, scores):
    return corpus.bag(
        with_token_counts(docs, scores)
        .select("doc_id", "n_pretokens", "n_tokens")
        .collect()
    )


@pytest.mark.parametrize("seed", [1, 2])
def test_counts_use_best_segmentation_with_ties_broken_by_fewest_tokens(spark, seed):
    rng = random.Random(seed)
    scores = {
        "".join(rng.choices("abé ", k=rng.randint(1, 4))): -rng.randint(1, 5)
        for _ in range(40)
    }
    rows = [
        (n, "".join(rng.choices("aaabbbéé \n", k=rng.randint(0, 60))))
        for n in range(300)
    ]
    expected = [(n, *viterbi_counts(text, scores)) for n, text in rows]
    assert actual_counts(corpus.table(spark, rows), scores) == corpus.bag(expected)


def test_job_matches_unigram_tokenizer(spark, small_dir):
    scores = read_unigram_scores(jobs.resolve_tokenizer_path(jobs.COUNTING_TOKENIZER))
    vocab = [(piece.replace(" ", "▁"), score) for piece, score in scores.items()]
    fallback = [("<unk>", 0.0), *((f"<0x{byte:02X}>", 0.0) for byte in range(256))]
    tokenizer = Tokenizer(models.Unigram(fallback + vocab, 0, True))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="never")
    rows = corpus.read(small_dir, "documents", "doc_id", "text")
    actual = dict(
        jobs.token_counts(spark, small_dir).select("doc_id", "n_tokens").collect()
    )
    assert actual == {
        doc_id: len(tokenizer.encode(" " + text)) for doc_id, text in rows
    }


@pytest.mark.parametrize("seed", range(12))
def test_long_pretoken_counts_are_independent_of_chunk_boundaries(monkeypatch, seed):
    rng = random.Random(seed)
    for name in (
        "_MAX_UNCUT_BYTES",
        "_MAX_TRIE_DEPTH",
        "_BYTES_AT_ONCE",
        "_WALK_BYTES",
    ):
        monkeypatch.setattr(token_counts, name, rng.randint(1, 14))
    alphabet = "aab é日😀"
    scores = {
        "".join(rng.choices(alphabet, k=rng.randint(1, 4))): -rng.randint(1, 5)
        for _ in range(3 + 3 * seed)
    }
    texts = [
        "".join(rng.choices(alphabet.replace(" ", "") * 9 + " ", k=rng.randint(0, 90)))
        for _ in range(30)
    ]
    texts += ["a" * 201, "ab" * 99, "日" * 77]
    actual = token_counts._TokenCounter(scores)(pa.array(texts))
    assert list(zip(*actual)) == [viterbi_counts(text, scores) for text in texts]


@pytest.mark.parametrize("kind", ["base64", "han", "one letter"])
def test_trie_depth_and_memory_are_bounded_for_long_text_without_spaces(
    monkeypatch, kind
):
    rng = random.Random(1)
    build_trie = token_counts.Trie.of
    depths = []
    text = {
        "base64": lambda: base64.b64encode(rng.randbytes(6_000_000)).decode(),
        "han": lambda: "".join(
            map(chr, rng.choices(range(0x4E00, 0x5A00), k=2_700_000))
        ),
        "one letter": lambda: "a" * 8_000_000,
    }[kind]()
    scores = read_unigram_scores(jobs.resolve_tokenizer_path(jobs.COUNTING_TOKENIZER))
    counter = token_counts._TokenCounter(scores)
    assert counter(pa.array([text[:9000]]))[1] == [
        viterbi_counts(text[:9000], scores)[1]
    ]

    def build_and_record_depth(strings):
        trie = build_trie(strings)
        depths.append(len(trie.level_edges))
        return trie

    monkeypatch.setattr(token_counts.Trie, "of", build_and_record_depth)
    tracemalloc.start()
    try:
        counter(pa.array([text]))
        assert tracemalloc.get_traced_memory()[1] < 100 << 20
    finally:
        tracemalloc.stop()
    assert sum(depths) < 10_000


def test_edge_case_rows(odd_docs):
    scores = {
        " ": -1,
        "a": -2,
        "aaa": -3,
        "ab": -3,
        " an": -2,
        "ber": -2,
        "ü": -4,
        "日本": -5,
    }
    assert actual_counts(odd_docs, scores) == corpus.bag(
        (n, *viterbi_counts(text, scores)) for n, text in corpus.EDGE_CASE_DOCS
    )


def test_empty_input(no_docs):
    assert not actual_counts(no_docs, {"a": -1.0})
