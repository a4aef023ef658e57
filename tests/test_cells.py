"""Test the Spark SQL CSV field parsers against pure Python reference implementations on synthetic input."""

import random
from datetime import datetime

from pyspark.sql import functions as F

from tillcast.functions import cells
from tillcast.sources.workspace import create_small_dataframe


def parse_texts(spark, texts, parser):
    df = create_small_dataframe(
        spark, [{"text": text} for text in texts], "text STRING"
    )
    return dict(df.select("text", parser(F.col("text"))).collect())


def reference_split_line(line):
    """Split a CSV line on commas preceded by an even number of quotes. Return None if the quoting is malformed."""
    fields = [""]
    for character in line:
        if character == "," and fields[-1].count('"') % 2 == 0:
            fields.append("")
        else:
            fields[-1] += character
    values = [
        field[1:-1].replace('""', '"') if '"' in field else field for field in fields
    ]
    requoted = [
        '"' + value.replace('"', '""') + '"' if '"' in field else value
        for field, value in zip(fields, values)
    ]
    return values if requoted == fields else None


def reference_parse_date(text):
    for date_format in ("%d/%m/%Y", "%d-%m-%Y", "%d.%m.%Y", "%Y-%m-%d"):
        try:
            parsed = datetime.strptime(text, date_format).date()
        except ValueError:
            continue
        if parsed.year >= 1900 and (
            date_format.startswith("%d") or text == parsed.isoformat()
        ):
            return parsed
    return None


def test_split_cells_matches_reference(spark):
    rng = random.Random(5)
    tokens = [",", ",", '"', '""', ',"', '",', "a", " ", "\r", "\\", "é"]
    lines = {"".join(rng.choices(tokens, k=rng.randrange(9))) for _ in range(20_000)}
    actual = parse_texts(
        spark,
        lines,
        lambda line: F.transform(cells.split_cells(line), cells.undouble_quotes),
    )
    assert actual == {line: reference_split_line(line) for line in lines}


def test_parse_date_matches_reference(spark):
    parts = [
        "0",
        "00",
        "1",
        "02",
        "2",
        "12",
        "13",
        "29",
        "31",
        "001",
        "24",
        "1899",
        "1900",
        "2024",
        "2100",
        "12024",
    ]
    separators = ["//", "--", "..", "/-", "  "]
    texts = {
        f"{a}{x}{b}{y}{c}"
        for a in parts
        for b in parts
        for c in parts
        for x, y in separators
    }
    assert parse_texts(spark, texts, cells.parse_date) == {
        text: reference_parse_date(text) for text in texts
    }
