"""Synthetic test documents and reference implementations of the exact operators."""

import random
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import xxhash
from pyspark.sql import functions as F

from flamewatch.sources.tables import create_local_df, table_path

DOCS = "doc_id long, text string"

# Output and temporary column names used by the operators, plus two names that need quoting.
CONFLICTING_COLUMNS = """key key_ fingerprint component_id leader root block data rest spans kept n_bytes found distance item_id
    start length ids shard piece offset sequence_id row label ratio log_ratio Toxicity quality lang_pred n_tokens
    cell score rank gain digest back_off c0 a.b odd`name""".split()


def random_text(seed, n_words):
    rng = random.Random(seed)
    syllables = (
        "an ber cho di el für ga hé in jo ka lu mon ne os pra qui ro st tu".split()
    )
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


EDGE_CASE_DOCS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (4, "one"),
    (5, "ONE"),
    (6, "two words"),
    (7, random_text(1, 60)),
    (7, random_text(1, 60)),
    (7, random_text(2, 60)),
    (8, random_text(2, 60)),
    (None, random_text(1, 60)),
    (None, random_text(3, 60)),
    (None, None),
    (-9, "日本語のテキスト 😀 \0 İstanbul ΟΔΟΣ <|endoftext|> it's J̌ a b x\x1cy " * 3),
    (2**62, random_text(4, 100_000)),
    (10, "a" * 70_000),
    (11, "ab" * 30_000 + "a" * 60),
]


def table(spark, rows, schema=DOCS, n_partitions=3):
    return create_local_df(spark, rows, schema).repartition(n_partitions)


def with_conflicting_columns(rows):
    return rows.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    )


def bag(rows):
    return Counter(map(tuple, rows))


def read(data_dir, name, *columns):
    return list(
        zip(
            *pq.read_table(table_path(data_dir, name), columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def fold(text):
    return " ".join(text.casefold().split())


def id_order(doc_id):
    return doc_id is None, doc_id or 0


def fingerprint(text, shingle_words=3):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - shingle_words + 1, 1)) if words else []
    hashes = [
        xxhash.xxh64(b" ".join(words[i : i + shingle_words]), seed=42).intdigest()
        for i in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
    )


def hamming_components(fingerprints, max_distance):
    """Map each fingerprint to its connected component ID using all-pairs Hamming distance."""
    values = np.array(sorted(set(fingerprints)), np.uint64)
    component = {}
    for start in values.tolist():
        frontier = [start]
        while frontier:
            if (value := frontier.pop()) not in component:
                component[value] = start
                frontier += values[
                    np.bitwise_count(values ^ np.uint64(value)) <= max_distance
                ].tolist()
    return component


def near_duplicates(rows):
    """Return ``(doc_id, fingerprint, component_id)`` for each row, with unsigned SimHash fingerprints."""
    hashes = [fingerprint(text) for _, text in rows]
    component = hamming_components(hashes, 3)
    members = {}
    for (doc_id, _), value in zip(rows, hashes):
        members.setdefault(component[value], []).append(doc_id)
    return [
        (doc_id, value, min(members[component[value]], key=id_order))
        for (doc_id, _), value in zip(rows, hashes)
    ]


def repeats(rows, window=50):
    """Deduplicate substrings across documents by indexing every window. Returns ``(doc_id, n_bytes, spans, kept)``."""
    rows = sorted(
        ((doc_id, (text or "").encode()) for doc_id, text in rows),
        key=lambda row: id_order(row[0]),
    )
    first_doc_by_window, result = {}, []
    for doc_id, data in rows:
        is_duplicate = np.zeros(len(data), bool)
        for offset in range(len(data) - window + 1):
            if (
                first_doc_by_window.setdefault(data[offset : offset + window], doc_id)
                != doc_id
            ):
                is_duplicate[offset : offset + window] = True
        boundaries = np.flatnonzero(
            np.diff(is_duplicate, prepend=False, append=False)
        ).tolist()
        deduplicated = np.frombuffer(data, np.uint8)[~is_duplicate].tobytes()
        result.append(
            (
                doc_id,
                len(data),
                tuple(zip(boundaries[::2], boundaries[1::2])),
                deduplicated,
            )
        )
    return result


def query(data_dir, table_name, sql):
    """Run a DuckDB query against one table in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as conn:
        conn.read_parquet(table_path(data_dir, table_name)).create_view(table_name)
        return conn.sql(sql).to_arrow_table()


def final_plan(rows):
    """Execute the query and return its final physical plan, including reused exchanges."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
