"""Small test tables covering many edge cases. All texts, including malformed ones, are synthetic."""

from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flamewatch.functions.labels import LABELS
from flamewatch.sources.tables import SCHEMAS

CAT, IDIOT, PAGE, SCUM = 451, 96, 827, 910

CLEAN = (0,) * 6
RUDE = (0, 1, 0, 0, 0, 1)
VILE = (1, 1, 1, 1, 0, 1)
UNRATED = (None,) * 6

TEXTS = [
    "You are an IDIOT!",
    "it is you, the cats.  Go away!\nWhy? e.g. this",
    "don't re-edit ... pages",
    "the and of",
    "",
    None,
    " \t\N{NO-BREAK SPACE}\x1f ",
    "  a\tb\N{NO-BREAK SPACE}c\N{ZERO WIDTH SPACE}d\N{IDEOGRAPHIC SPACE}e\x85f.\N{EM SPACE}\r\n",
    "«ÉTÉ» 100% 😡 のぬけ e\N{COMBINING ACUTE ACCENT}",
    "geese boxes running ladies women glasses news mice",
    '?!? ... ~~~~ \\ "quoted, too"',
    "scum idiots " * 300,
    "x" * 5001,
    "idiot scum page",
]


def at(hours):
    return datetime(2024, 3, 9, 22, 30) + timedelta(hours=hours)


def comment(comment_id, page_id, text, labels, source_split="train", total=0):
    return (comment_id, page_id, text, *labels[:3], source_split, *labels[3:], total)


def _comments():
    rows = []
    for i in range(70):
        text = TEXTS[i % len(TEXTS)]
        labels = (
            VILE if text and "scum" in text else RUDE if i % len(TEXTS) == 0 else CLEAN
        )
        page_id = 1 if i % 3 == 0 else i
        rows.append(
            comment(5_000_000_000 + 7 * i, page_id, text, labels, total=sum(labels))
        )
    return [
        *rows,
        comment(-(2**63), None, "idiot", CLEAN, None, 3),
        comment(2**63 - 1, None, "idiot", CLEAN, 'te,"st', None),
        comment(0, 1, "cats", VILE),
        comment(1, 1, None, RUDE),
        comment(2, 2, "idiot page", UNRATED, total=None),
        comment(3, 2, "scum", (-1,) * 6),
        comment(4, 2, "idiot idiot", (0, None, 2, 0, -1, 1)),
    ]


def _lines():
    files = {
        "export 1+a%20.csv": [
            "\N{ZERO WIDTH NO-BREAK SPACE}marked start,c0,0,0,0,train,0,0,0,0",
            "comment_text,id,identity_hate,insult,obscene,set,severe_toxic,threat,toxic,toxicity",
            "you are an idiot!,c2,0,1,0,train,0,0,1,2",
            "you are an idiot!,c2,0,1,0,train,0,0,1,2",
            "",
            "   ",
            "hello, world,c7,0,0,0,train,0,0,0,0",
            '"hello, ""world""",c8,0,0,0,train,0,0,0,0',
            '" two',
            "",
            'lines \\",c9,1,1,0,test,0,0,1,3',
            "short row,c10,0",
            "long row,c11,0,0,0,train,0,0,0,0,",
            "float label,c12,0.0,0,0,train,0,0,0,0",
            "tab label,c13,\t0,0,0,train,0,0,0,0",
            "unrated,c14,-1,,0,train,0,0,0,0",
        ],
        "007": [
            " padded cats ,c2, 1,0 ,0,,0,0,0, 1 ",
            ",,0,0,0,train,0,0,0,",
            '"",c15,0,0,0,test,0,0,1,9',
        ],
        "_hidden.gz": ["#not a comment,c16,0,0,0,train,0,0,0,0"],
        "blank.csv": [""],
    }
    return [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ][::-1]


def _feed():
    rows = [
        (100 + n, n % 3 or None, text, at(n // 3) if n != 2 else None, at(5 * n))
        for n, text in enumerate(TEXTS)
    ]
    already_in_corpus = (2, 9, "another text of scum", at(1), at(30))
    return [*rows, *[rows[0]] * 10, rows[5], already_in_corpus]


def _ratings():
    rows = [
        (1, 100, *RUDE, at(2), at(2)),
        (2, 100, *CLEAN, at(30), at(31)),
        (
            3,
            100,
            *VILE,
            at(10),
            at(70),
        ),  # arrives late, with an earlier event time than the previous rating
        (5, 101, *RUDE, at(8), at(8)),
        (4, 101, *CLEAN, at(8), at(60)),  # same event time, lower id
        (6, 102, *RUDE, at(12), at(12)),
        (7, 102, *VILE, None, at(65)),  # null event time sorts as the oldest
        (8, 113, *VILE, None, at(0)),  # arrives before its comment
        (9, 103, *CLEAN, at(16), at(16)),
        (10, 103, 0, None, -1, 0, 1, None, at(50), at(50)),  # retracts some labels
        (11, 2, *RUDE, at(40), at(40)),
        (12, 0, *UNRATED, at(41), at(41)),
        (13, 999, *RUDE, at(42), at(42)),  # references an unknown comment
    ]
    return [*rows, rows[0], rows[-1]]


def _weights(label_index):
    weights = [0.0] * 1000
    weights[IDIOT], weights[SCUM], weights[CAT], weights[0] = (
        1.0 + label_index % 2,
        4.0 - 2 * label_index,
        -0.25,
        0.5,
    )
    return weights


_MODELS = {
    "deployed_logistic": [
        (label, -1.0, _weights(label_index)) for label_index, label in enumerate(LABELS)
    ][::-1],
    "deployed_trees": [
        ("identity_hate", SCUM, 0.5, CAT, 0.5, IDIOT, 1.0, 0.01, 0.5, 0.4, 0.9),
        ("insult", IDIOT, 0.0, None, None, PAGE, 0.5, 0.02, 0.9, 0.8, 0.3),
        ("obscene", SCUM, 0.5, CAT, 0.5, None, -1.0, 0.03, 0.6, 0.8, 0.1),
        ("severe_toxic", IDIOT, 1.0, CAT, None, SCUM, 299.5, 0.04, 0.9, 0.5, 0.7),
        ("threat", 0, -1.0, CAT, 0.5, 999, 0.5, 0.9, 0.9, 0.05, 0.9),
        ("toxic", IDIOT, 0.5, 1000, 0.5, -1, -0.5, 0.06, 0.7, 0.2, 0.9),
    ],
}

EDGE_CASES = {
    "talk_comments": _comments(),
    "comment_lines": _lines(),
    "comment_feed": _feed(),
    "comment_ratings": _ratings(),
    "stop_words": [
        (word,) for word in "you are an it is the and of don't a you Go".split()
    ],
    "base_nouns": [
        (noun,)
        for noun in "cat cat page box boxe lady woman glass glasses new news idiot".split()
    ],
    "irregular_nouns": [
        ("geese", "goose"),
        ("geese", "gander"),
        ("mice", "mousy"),
        ("mice", "mouse"),
        ("news", "news"),
        ("cats", None),
    ],
    "documents": [(doc_id, TEXTS[doc_id % len(TEXTS)]) for doc_id in range(60)],
    "labels": [(n, int(n % len(TEXTS) in (0, 11, 13))) for n in range(45)]
    + [(50, None), (51, -1), (99, 1)],
    **_MODELS,
}

EMPTY = {name: [] for name in SCHEMAS} | _MODELS


def write(directory, rows_by_table):
    """Write tables as Parquet files with their declared schemas, and return the directory path."""
    for name, rows in rows_by_table.items():
        write_file(directory / f"{name}.parquet", name, rows)
    return str(directory)


def write_file(path, table_name, rows):
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )
