"""Parse quoted, multiline CSV records in parallel. Spark's multiline reader uses a single task per file.

A quote opens a field only at the start of the field, so a stray one, as in ``5" nail``, is a literal character.
Each line preserves, toggles or resets the quote state (whether a quoted field is open). A task cannot know the
initial state of its file chunk, so it tracks both possibilities. One summary row per chunk then resolves the state.
Files are read once, no task has to read a whole file, and single-line records are never sorted or grouped.

A quote followed directly by text does not close a field from an earlier line. It is either a stray quote or the
opening quote of a later record. Its line therefore starts a new record, and the previous record stays unclosed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flamewatch.sources.storage import materialize

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT})?+[^,]*+'
_ENDS_OPEN = rf'\A(?:{_FIELD},)*+"{_QUOTED_TEXT}\z'
_TEXT_AFTER_QUOTE = rf'\A{_QUOTED_TEXT}"(?!,|\r?\z)'
_CHUNK_KEYS = ["file", "chunk"]
_RECORD_KEYS = ["file", "first_chunk", "later_starts"]


def split_fields(record: Column) -> Column:
    """Split a complete record into fields, stripping enclosing quotes and unescaping doubled quotes."""

    def unquote(field: Column) -> Column:
        quoted_text, suffix = (
            F.regexp_extract(field, rf'(?s)\A"({_QUOTED_TEXT})"?(.*)', group)
            for group in (1, 2)
        )
        unquoted = F.concat(F.replace(quoted_text, F.lit('""'), F.lit('"')), suffix)
        return F.when(field.startswith('"'), unquoted).otherwise(field)

    unquoted_fields = F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({_FIELD})")),
        unquote,
    )
    return F.when(record.contains('"'), unquoted_fields).otherwise(F.split(record, ","))


def has_unclosed_quote(line: Column) -> Column:
    """Return whether the first line of a record ends inside a quoted field."""
    return line.contains('"') & line.rlike(_ENDS_OPEN)


def join_lines(lines: DataFrame) -> DataFrame:
    """Merge lines, ordered by ``(file, chunk, position)``, into ``(file_name, raw_line, is_closed)`` records.

    Closed records of any size are assembled in two stages: within each chunk, then across chunks. An unclosed
    quote may span most of a file, so its lines are returned individually, with ``is_closed`` set to false.

    A chunk's lines must be contiguous within one partition, as a file scan produces them. They are materialized
    in the shared folder, so chunk boundaries stay stable even if the cluster is resized.
    """
    lines_with_state = _with_quote_states(lines)
    is_single_line = ~F.col("open_before") & ~F.col("opens")
    fragments = _assign_record_keys(lines_with_state.filter(~is_single_line))
    multiline_df = fragments.join(
        _record_closed_flags(fragments), [*_RECORD_KEYS, "chunk"]
    )
    multiline_df = multiline_df.withColumn(
        "apart", F.when(~F.col("is_closed"), F.struct("chunk", "position"))
    )
    for extra_keys, sort_key in ((["chunk"], "position"), ([], "chunk")):
        sorted_lines = F.sort_array(F.collect_list(F.struct(sort_key, "raw_line")))
        groups = multiline_df.groupBy(
            *_RECORD_KEYS, *extra_keys, "file_name", "is_closed", "apart"
        )
        multiline_df = groups.agg(
            F.array_join(sorted_lines["raw_line"], "\n").alias("raw_line")
        )
    single_line_df = lines_with_state.filter(is_single_line).select(
        "file_name", "raw_line", F.lit(True).alias("is_closed")
    )
    return single_line_df.union(multiline_df.select(single_line_df.columns))


def _record_closed_flags(fragments: DataFrame) -> DataFrame:
    """Compute ``is_closed`` for each multiline record, with one row per record and chunk to avoid a skewed join key."""
    ends_record = F.col("open_before") & ~F.col("stays_open")
    chunks = fragments.groupBy(*_RECORD_KEYS, "chunk").agg(
        F.bool_or(ends_record).alias("ends")
    )
    return chunks.select(
        *_RECORD_KEYS,
        "chunk",
        F.bool_or("ends").over(Window.partitionBy(_RECORD_KEYS)).alias("is_closed"),
    )


def _with_quote_states(lines: DataFrame) -> DataFrame:
    """Add flags for whether a quoted field is ``open_before`` each line, and whether one ``opens`` or ``stays_open`` in it."""
    line = F.col("raw_line")
    forces_new_record = F.col("restarts")
    lines = lines.withColumns(
        {"opens": has_unclosed_quote(line), "restarts": line.rlike(_TEXT_AFTER_QUOTE)}
    )
    remains_open = ~line.contains('"') | has_unclosed_quote(F.concat(F.lit('"'), line))
    lines = lines.withColumn(
        "stays_open", F.when(forces_new_record, F.col("opens")).otherwise(remains_open)
    )
    # Marked nondeterministic to prevent filter pushdown, because each result depends on the preceding rows.
    quote_state_udf = F.arrow_udf(
        follow_quotes, "if_closed boolean, if_open boolean"
    ).asNondeterministic()
    lines = lines.withColumn(
        "before", quote_state_udf(F.xxhash64(*_CHUNK_KEYS), "opens", "stays_open")
    )
    states_before = F.struct(
        *(
            (F.col("before")[field] & ~forces_new_record).alias(field)
            for field in ("if_closed", "if_open")
        )
    )
    lines = materialize(
        lines.withColumn("before", states_before).drop("restarts"), "quoted-lines"
    )

    # Materialize the chunk table so that Spark knows its size and can plan the join without shuffling the lines.
    lines = lines.join(
        materialize(_find_continuation_chunks(lines), "open-chunks"),
        _CHUNK_KEYS,
        "left",
    )
    open_before = F.when(F.isnull("carried_from"), F.col("before.if_closed")).otherwise(
        F.col("before.if_open")
    )
    return lines.withColumn("open_before", open_before)


def follow_quotes(
    batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    """Yield the quote state before each line, for both initial states of its chunk: ``if_closed`` and ``if_open``.

    Each batch holds every line's chunk ID, whether the line ``opens`` a field, and whether an open field ``stays_open``.
    """
    initial_states = np.array([[False], [True]])
    prev_chunk_id, prev_states = None, initial_states
    for batch in batches:
        chunk_ids, opens, stays_open = (
            column.to_numpy(zero_copy_only=False) for column in batch
        )
        is_chunk_start = np.append(
            chunk_ids[0] != prev_chunk_id, chunk_ids[1:] != chunk_ids[:-1]
        )
        # The state is known at batch and chunk starts, and after a line that resets it. Toggle parity gives the rest.
        is_known = np.append(True, (opens == stays_open)[:-1]) | is_chunk_start
        known_states = np.where(
            is_chunk_start,
            initial_states,
            np.hstack([prev_states, np.tile(opens[:-1], (2, 1))]),
        )
        last_known_idx = np.flatnonzero(is_known)[is_known.cumsum() - 1]
        toggle_parity = np.logical_xor.accumulate(
            np.append(False, (opens & ~stays_open)[:-1])
        )
        states_before = (
            known_states[:, last_known_idx]
            ^ toggle_parity
            ^ toggle_parity[last_known_idx]
        )
        prev_chunk_id = chunk_ids[-1]
        prev_states = np.where(states_before[:, -1:], stays_open[-1], opens[-1])
        yield pa.StructArray.from_arrays(list(states_before), ["if_closed", "if_open"])


def _find_continuation_chunks(lines: DataFrame) -> DataFrame:
    """Return ``(file, chunk, carried_from)``: each chunk that begins inside a quoted field, and that record's first chunk."""

    def get_final_state(state_column: str) -> Column:
        return F.max_by(
            F.when(F.col(state_column), F.col("stays_open")).otherwise(F.col("opens")),
            "position",
        )

    chunks = lines.groupBy(_CHUNK_KEYS).agg(
        get_final_state("before.if_closed").alias("opens"),
        get_final_state("before.if_open").alias("stays_open"),
        F.bool_or(~F.col("before.if_open")).alias("starts_even_if_open"),
    )
    # Like a line, a chunk preserves, toggles or resets the quote state. The base state is the start-of-file state
    # that, through toggles alone, would produce the state left by the most recent resetting chunk.
    preceding_window = (
        Window.partitionBy("file")
        .orderBy("chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    opens = F.col("opens")
    stays_open = F.col("stays_open")
    toggle_parity = F.col("flipped")
    base_state = F.last(
        F.when(opens == stays_open, opens != toggle_parity), ignorenulls=True
    ).over(preceding_window)
    record_start_chunk = F.when(
        ~F.col("begins_open") | F.col("starts_even_if_open"), F.col("chunk")
    )
    return (
        chunks.withColumn(
            "flipped", F.count_if(opens & ~stays_open).over(preceding_window) % 2 == 1
        )
        .withColumn(
            "begins_open", F.coalesce(base_state, F.lit(False)) != toggle_parity
        )
        .withColumn("carried_from", F.max(record_start_chunk).over(preceding_window))
        .filter("begins_open")
        .select(*_CHUNK_KEYS, "carried_from")
    )


def _assign_record_keys(fragments: DataFrame) -> DataFrame:
    """Key each fragment by its record's first chunk and the number of multiline records that start later in that chunk."""
    chunk_window = Window.partitionBy(_CHUNK_KEYS)
    start_count = F.count_if(~F.col("open_before"))
    running_count = start_count.over(chunk_window.orderBy("position"))
    total_count = start_count.over(chunk_window)
    return fragments.withColumns(
        {
            "first_chunk": F.when(running_count > 0, F.col("chunk")).otherwise(
                F.col("carried_from")
            ),
            "later_starts": F.when(
                running_count > 0, total_count - running_count
            ).otherwise(0),
        }
    )
