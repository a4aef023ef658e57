"""Tests for normalizing third-party WARC archives. All records, including the corrupt ones, are synthetic."""

import gzip
import random

import pytest
from pyspark.errors import PythonException

from tillcast.llm import warc

BLOCKS = [b"", b"WARC/1.0\r\n\r\n", random.Random(1).randbytes(2_500_000), b"last"]


def make_warc_record(record_id, block):
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:{record_id}>\r\nNote: folded\r\n line\r\n"
    return (
        f"{header}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


RECORDS = [make_warc_record(record_id, block) for record_id, block in enumerate(BLOCKS)]


def test_writes_each_record_as_an_indexed_gzip_member(spark, tmp_path):
    source_path = tmp_path / "crawl 1%.warc.gz"
    output_dir = tmp_path / "seekable ü"
    source_path.write_bytes(gzip.compress(b"".join(RECORDS)))
    for _ in range(2):
        (summary,) = warc.normalize_archives(
            spark, str(source_path), str(output_dir)
        ).collect()
    assert {path.name for path in output_dir.iterdir()} == {
        summary.archive,
        summary.archive + warc.INDEX_SUFFIX,
    }

    archive = (output_dir / summary.archive).read_bytes()
    index_df = warc.read_index(spark, str(output_dir))
    assert (summary.n_records, summary.n_bytes) == (4, len(archive))
    assert gzip.decompress(archive) == b"".join(RECORDS)
    assert [
        gzip.decompress(archive[row.offset : row.offset + row.length])
        for row in index_df.collect()
    ] == RECORDS

    (record,) = warc.read_records(
        index_df.filter("record_id = '<urn:1>'"), str(output_dir)
    ).collect()
    assert (record.payload, record.headers["note"]) == (BLOCKS[1], "folded line")


@pytest.mark.parametrize(
    "damaged",
    [
        gzip.compress(RECORDS[3])[:-12],
        gzip.compress(RECORDS[3][:-6]),
        gzip.compress(RECORDS[3] + b"junk"),
        b"plain",
    ],
    ids=["cut stream", "cut record", "junk between records", "not compressed"],
)
def test_corrupt_archive_raises_with_filename_and_leaves_no_output(
    spark, tmp_path, damaged
):
    (tmp_path / "bad.warc.gz").write_bytes(damaged)
    with pytest.raises(PythonException, match="bad.warc.gz is broken"):
        warc.normalize_archives(
            spark, str(tmp_path / "bad.warc.gz"), str(tmp_path / "out")
        )
    assert not list((tmp_path / "out").iterdir())


def test_header_with_bare_line_feeds_raises_instead_of_consuming_next_record(
    spark, tmp_path
):
    (tmp_path / "mixed.warc.gz").write_bytes(
        gzip.compress(RECORDS[0].replace(b"\r\n", b"\n") + RECORDS[3])
    )
    with pytest.raises(
        PythonException, match="after 0 records: a header ends in a bare line feed"
    ):
        warc.normalize_archives(
            spark, str(tmp_path / "mixed.warc.gz"), str(tmp_path / "out")
        )
