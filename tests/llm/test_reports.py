"""Compare each report with its brute-force reference on sample, edge-case and empty corpora."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.llm import brute_force
from tillcast.llm import reports

DOCUMENTS = ("documents", "doc_id", "text")

CASES = {
    reports.near_duplicate_report: (brute_force.near_duplicates, DOCUMENTS),
    reports.repeated_bytes_report: (brute_force.repeated_bytes, DOCUMENTS),
    reports.personal_data_report: (brute_force.personal_data, DOCUMENTS),
    reports.repeated_passage_report: (brute_force.repeated_passages, DOCUMENTS),
    reports.repetition_report: (brute_force.repetition, DOCUMENTS),
    reports.token_count_report: (brute_force.token_counts, DOCUMENTS),
    reports.encoding_report: (brute_force.encodings, DOCUMENTS),
    reports.contamination_report: (
        brute_force.contamination,
        DOCUMENTS,
        ("benchmark", "item_id", "text"),
    ),
    reports.archive_pages: (brute_force.archived_pages, ("pages", "page_id", "html")),
}


def pairs(data_dir, table_name, id_col, text_col):
    table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=[id_col, text_col]
    )
    return list(zip(table[id_col].to_pylist(), table[text_col].to_pylist()))


@pytest.fixture(scope="module")
def rows_of(spark, corpus_dirs, start_cases):
    return start_cases(
        test_report_equals_brute_force,
        lambda job, corpus: job(spark, corpus_dirs[corpus]).collect(),
    )


@pytest.mark.parametrize("corpus", ["odd", "sample", "empty"])
@pytest.mark.parametrize("job", CASES)
def test_report_equals_brute_force(rows_of, corpus_dirs, job, corpus):
    reference_fn, *sources = CASES[job]
    expected = list(
        reference_fn(*[pairs(corpus_dirs[corpus], *source) for source in sources])
    )
    num_columns = len(expected[0]) if expected else 1
    assert Counter(
        row[:num_columns] for row in rows_of(job=job, corpus=corpus)
    ) == Counter(expected)
