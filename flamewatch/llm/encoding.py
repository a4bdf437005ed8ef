"""Executor-side encoding of texts to token ids, using a ``tokenizers`` file."""

from __future__ import annotations

import re
from array import array
from functools import cached_property

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from flamewatch.llm.arrays import to_binary_array, flatten_to_bytes

# Just under the size at which a dict doubles its hash table.
_MAX_CACHED_WORDS = 340_000
_MAX_CACHED_LENGTH = 40

# Latin-1 letters, followed by any ASCII punctuation that cannot start a contraction or a special token.
_PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:;=-@]*)")
# Detects tokenizers that cannot encode word by word because they encode whitespace or use context across it.
_PROBE_TEXT = " The café's\tmenu,  Über 12.5%?!\n\nnaïve (re-read) it. STRAßE; new york camelCase "


class Encoder:
    """Encodes texts as little-endian 32-bit token ids, without adding special tokens.

    Most words in a corpus occur many times. If an initial check shows that the tokenizer encodes words independently
    of their context, token ids are cached per word. This produces the same ids about ten times faster.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._definition = tokenizer_json

    def __call__(self, texts: pa.Array) -> pa.Array:
        return (
            self._whole_texts(texts)
            if self._words is None
            else self._words.encode(texts)
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _words(self) -> _WordIdCache | None:
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        if self._tokenizer.pre_tokenizer is None or not all(
            re.fullmatch(r"[<\[]\S*", token) for token in added_tokens
        ):
            return None
        cache = _WordIdCache(self._tokenizer)
        probe = pa.array([_PROBE_TEXT])
        return cache if cache.encode(probe) == self._whole_texts(probe) else None

    def _whole_texts(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [_encode_text(self._tokenizer, text) for text in texts.to_pylist()],
            pa.large_binary(),
        )


class _WordIdCache(dict):
    """A bounded cache of token ids per word. Entries are never evicted, since frequent words tend to appear early."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__()
        self._tokenizer = tokenizer
        self._tokenize = tokenizer.model.tokenize
        normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._spelling = [
            "".join(part for part, _ in split(normalize(chr(code_point))))
            for code_point in range(256)
        ]

    def __missing__(self, word: str) -> bytes:
        match = _PLAIN_WORD.fullmatch(word)
        if match is None:
            ids = _encode_text(self._tokenizer, word)
        elif match[2]:
            ids = self[match[1]] + self[match[2]]
        else:
            ids = array(
                "I",
                [token.id for token in self._tokenize(word.translate(self._spelling))],
            ).tobytes()
        if len(self) < _MAX_CACHED_WORDS and len(word) <= _MAX_CACHED_LENGTH:
            self[word] = ids
        return ids

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text by concatenating the token ids of its words."""
        words = pc.ascii_split_whitespace(texts)
        encoded = words.flatten().dictionary_encode()
        unique_words = encoded.dictionary.to_numpy(zero_copy_only=False)
        ids, offsets = flatten_to_bytes(
            pa.array([self[word] for word in unique_words], pa.large_binary()).take(
                encoded.indices
            )
        )
        return to_binary_array(ids, offsets[words.offsets.to_numpy()])


def _encode_text(tokenizer: Tokenizer, text: str) -> bytes:
    return array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
