"""Edge-case test corpus. All texts, addresses and numbers are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

SYLLABLES = ["ba", "de", "ké", "lo", "mu", "ni", "ñu", "ra", "sü", "to", "vi", "ze"]

# Names that collide with the operators' output or intermediate columns, plus two that need quoting.
CONFLICTING_COLUMN_NAMES = [
    "row_key",
    "others",
    "count",
    "spans",
    "n_words",
    "Score",
    "predicted",
    "kept",
    "size",
    "digest",
    "c0",
    "token_ids",
    "contaminated",
    "findings",
    "join_salt",
    "a.b",
    "odd `name",
]


def generate_text(seed, n_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = generate_text(f"{seed} {position}", 1)
    return " ".join(words)


ITEMS = [
    (2, generate_text("question", 30)),
    (10, generate_text("question", 20).upper()),
    (10, generate_text("second text of an item", 14)),
    (3, "Quick, brown fox!"),
    (4, "Xylophone"),
    (5, "one two three four five six"),
    (6, "?!"),
    (7, None),
    (None, generate_text("nameless", 15)),
]

DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "word"),
    (5, "WORD"),
    (6, "Ünï ÜNÏ    x \u0085 😀 a\x00b 日本語のテキスト"),
    (-7, generate_text("copied", 120)),
    (8, generate_text("copied", 120)),
    (9, apply_random_edits(generate_text("copied", 120), 1, 2)),
    (10, generate_text("copied", 120).replace(" ", "\t \n")),
    (
        11,
        f"{generate_text(11, 200)} {generate_text('passage', 60)} {generate_text(12, 200)}",
    ),
    (
        12,
        f"{generate_text('passage', 60)}\n{generate_text(13, 300)}\n{generate_text('passage', 60)}",
    ),
    (13, generate_text("repeated row", 90)),
    (13, generate_text("repeated row", 90)),
    (14, generate_text("one text under an id", 70)),
    (14, generate_text("another under the same", 70)),
    (None, generate_text("no id", 70)),
    (None, generate_text("copied", 120)),
    (None, None),
    (15, "again and " * 400),
    (16, "a" * 30_000),
    (17, f"{generate_text(17, 110_000)} {generate_text('passage', 60)}"),
    (18, "line one\nline one\n \n \nline one \n# $5 & <b>|*%\n\nline one"),
    (
        19,
        f"{generate_text(19, 10)}, {generate_text('question', 30).replace(' ', '; ')} the QUICK brown-fox, xylophone",
    ),
    (20, f"{generate_text(20, 247)} {generate_text('question', 13)}"),
    (21, f"{generate_text(21, 248)} {generate_text('question', 13)}"),
    (
        22,
        f"{generate_text('question', 12)} zero one two three four five {generate_text('nameless', 15)} two three four five six",
    ),
    (
        23,
        "😀 é ann@mail.example.org.b@c.de, x@y a@b.cd_e@f.gh 10.0.0.1 1.2.3.256 01.002.3.4.5.6.7.8.9 1234.1.1.1",
    ),
    (
        24,
        "4111 1111 1111 1111, 4111-1111-1111-1112; +1 (555) 010-9999. +12 34 +192.168.10.1 5 4111111111111111",
    ),
    (25, f"{'1 ' * 5_000}x@{'a.' * 5_000}z +1{' ' * 5_000}"),
    (
        26,
        "it's they'll  'd\n\nNext\nline a<|endoftext|>b <|endoftext|> <s> x  　 y \n z!!! 12ab  ",
    ),
    (2**63 - 1, generate_text("largest id", 60)),
]

PAGES = [
    (1, "http://a.example/", "<p>é</p>" * 40),
    (0, "http://b.example/with space\r\nWARC-Type: x", "<p>é</p>" * 40),
    (None, None, "<p>é</p>" * 40),
    (2, "http://c.example/", "x" * 99),
    (3, "http://d.example/", "x" * 99),
    (4, "http://e.example/", "é" * 50),
    (5, "http://f.example/", "é" * 50),
    (6, None, None),
    (7, "", ""),
    (8, "http://g.example/", "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" * 9),
    (8, "http://g.example/", "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" * 9),
    (None, "http://h.example/", "only without an id " * 9),
    (-9, "http://i.example/", generate_text("long page", 400_000)),
]

LABELS = [
    (4, 0),
    (8, 0),
    (11, 1),
    (11, 0),
    (12, None),
    (None, 1),
    (13, 0),
    (14, 1),
    (1, 0),
    (999, 1),
]


def table(rows, extra_columns=(), **column_types):
    columns = {
        name: pa.array([row[i] for row in rows], dtype)
        for i, (name, dtype) in enumerate(column_types.items())
    }
    for name in extra_columns:
        columns[name] = pa.array(
            [None if i % 3 else name for i in range(len(rows))], pa.string()
        )
    return pa.table(columns)


def documents(spark, rows, extra_columns=()):
    return spark.createDataFrame(
        table(rows, extra_columns, doc_id=pa.int64(), text=pa.string())
    )


def write_tables(output_dir, docs=DOCUMENTS, items=ITEMS, pages=PAGES, labels=LABELS):
    """Write the four input tables as multi-file Parquet datasets with extra columns, and return the directory."""
    tables = {
        "documents": table(
            docs, CONFLICTING_COLUMN_NAMES, doc_id=pa.int64(), text=pa.string()
        ).append_column(
            "n_chars",
            pa.array([len(text) if text else None for _, text in docs], pa.int64()),
        ),
        "benchmark": table(
            items, CONFLICTING_COLUMN_NAMES, item_id=pa.int64(), text=pa.string()
        ),
        "pages": table(
            pages,
            CONFLICTING_COLUMN_NAMES,
            page_id=pa.int64(),
            url=pa.string(),
            html=pa.string(),
        ),
        "labels": table(labels, ["text", "count"], doc_id=pa.int64(), toxic=pa.int32()),
    }
    for name, arrow_table in tables.items():
        (output_dir / f"{name}.parquet").mkdir()
        for partition_id in range(3):
            partition = arrow_table.take(
                pa.array(range(partition_id, len(arrow_table), 3), pa.int64())
            )
            pq.write_table(
                partition, output_dir / f"{name}.parquet" / f"{partition_id}.parquet"
            )
    return str(output_dir)
