"""Tests for decontamination against hand-computed spans, item ids and flags. The benchmark items are synthetic."""

import pytest

from tests.llm.odd_corpus import documents
from tillcast.errors import InputError
from tillcast.llm.decontamination import find_contamination


def numbered_words(prefix, start, end):
    return " ".join(f"{prefix}{i}" for i in range(start, end))


ITEMS = [
    ("9", numbered_words("q", 0, 20)),
    ("10", numbered_words("q", 7, 20)),
    ("short", "Blue whale?"),
    ("short", "Blue whale?"),
    (None, "unlisted item"),
    ("wordless", "?!"),
    ("absent", None),
]

# Each case holds the input text, followed by the expected n_words, hit_spans, item_ids and contaminated values.
CASES = {
    "one window": (f"a b {numbered_words('q', 0, 13)} c", 16, [(2, 15)], ["9"], True),
    "one word too few": (numbered_words("q", 0, 12), 12, [], [], False),
    "a changed word": (
        numbered_words("q", 0, 13).replace("q6", "x"),
        13,
        [],
        [],
        False,
    ),
    "the shingles in another order": (
        f"{numbered_words('q', 5, 13)} {numbered_words('q', 0, 8)}",
        16,
        [],
        [],
        False,
    ),
    "overlapping windows of two items": (
        numbered_words("q", 0, 20),
        20,
        [(0, 20)],
        ["10", "9"],
        True,
    ),
    "a short item twice": (
        "BLUE-whale, and a blue\nwhale",
        6,
        [(0, 2), (4, 6)],
        ["short"],
        True,
    ),
    "exactly a twentieth": (
        f"blue whale {numbered_words('w', 0, 38)}",
        40,
        [(0, 2)],
        ["short"],
        True,
    ),
    "just under a twentieth": (
        f"blue whale {numbered_words('w', 0, 39)}",
        41,
        [(0, 2)],
        ["short"],
        False,
    ),
    "the end of a long text": (
        f"{numbered_words('w', 0, 99_998)} blue whale",
        100_000,
        [(99_998, 100_000)],
        ["short"],
        False,
    ),
    "an item without id": ("an unlisted item", 3, [(1, 3)], [], True),
    "no words": ("?!", 0, [], [], False),
    "no text": (None, 0, [], [], False),
}


@pytest.fixture(scope="module")
def docs(spark):
    return documents(
        spark, [(doc_id, case[0]) for doc_id, case in enumerate(CASES.values())]
    )


@pytest.fixture(scope="module")
def found(spark, docs):
    result_df = find_contamination(
        docs, spark.createDataFrame(ITEMS, "item_id string, text string")
    )
    return {row.text: row for row in result_df.collect()}


@pytest.mark.parametrize("case", CASES)
def test_hits_cover_only_full_ngram_matches(found, case):
    text, *expected = CASES[case]
    row = found[text]
    assert [
        row.n_words,
        [tuple(span) for span in row.hit_spans],
        row.item_ids,
        row.contaminated,
    ] == expected
    assert row.n_hit == sum(end - start for start, end in row.hit_spans)


def test_rejects_benchmark_without_item_id_column(docs):
    with pytest.raises(InputError, match="benchmark: item_id"):
        find_contamination(docs, docs)
