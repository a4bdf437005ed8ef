"""The cleaning stages that need no word list, as built-in expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flamewatch.functions.columns import ColumnOrName

# Unicode white space and the four ASCII separators: the characters that ``str.split`` cuts at.
WHITESPACE_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]"
NON_WHITESPACE_PATTERN = r"[^\p{IsWhite_Space}\x1c-\x1f]"


def null_to_empty(text: ColumnOrName) -> Column:
    """The text, with null read as empty."""
    return F.coalesce(text, F.lit(""))


def lowercase(text: ColumnOrName) -> Column:
    """Unicode lower case; null becomes empty."""
    return F.lower(null_to_empty(text))


def trim_whitespace(text: ColumnOrName) -> Column:
    """The text without white space at either end."""
    # The look-behind lets only the start of a run try to match, which keeps long runs linear.
    return F.regexp_replace(
        text,
        rf"\A{WHITESPACE_PATTERN}++|{WHITESPACE_PATTERN}(?<!{WHITESPACE_PATTERN}{WHITESPACE_PATTERN}){WHITESPACE_PATTERN}*+\z",
        "",
    )


def sentences(text: ColumnOrName) -> Column:
    """The trimmed pieces between runs of white space that follow ``.``, ``!`` or ``?``."""
    return drop_empty(
        F.split(
            trim_whitespace(null_to_empty(text)), rf"(?<=[.!?]){WHITESPACE_PATTERN}+"
        )
    )


def tokens(text: ColumnOrName) -> Column:
    """The text's words in order, with their punctuation still attached."""
    return drop_empty(F.split(null_to_empty(text), f"{WHITESPACE_PATTERN}+"))


def strip_punctuation(words: ColumnOrName) -> Column:
    """Delete the 32 ASCII punctuation marks from each token, so ``re-edit`` becomes ``reedit``."""
    return F.transform(words, lambda word: F.regexp_replace(word, r"\p{Punct}", ""))


def drop_empty(words: ColumnOrName) -> Column:
    """The tokens that are not empty."""
    return F.array_remove(words, "")


def join_tokens(words: ColumnOrName) -> Column:
    """The tokens as one string, separated by single spaces."""
    return F.array_join(words, " ")
