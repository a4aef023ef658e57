"""Jobs that run one operator over a full table and report per-row counts and digests.

Each job takes a SparkSession and the directory of the Parquet tables. Digests are lowercase hex SHA-256, so
two runs can be compared without storing their output text.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm import bpe, warc
from tillcast.llm.decontamination import find_contamination
from tillcast.llm.jaccard_join import find_near_duplicate_groups
from tillcast.llm.personal_data import find_personal_data
from tillcast.llm.repetition import evaluate_repetition
from tillcast.llm.scratch import materialize_result
from tillcast.llm.substring_dedup import remove_repeated_passages
from tillcast.llm.suffix_dedup import remove_repeated_bytes
from tillcast.llm.token_counts import count_tokens
from tillcast.llm.toxicity import fit_toxicity, score_toxicity
from tillcast.operators.skew import salted_join
from tillcast.sources import files
from tillcast.sources.workspace import resolve_output_folder, get_checkpoint_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"

# PII types that get a count column, in output order.
COUNTED_KINDS = ("email", "ip", "card", "phone")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``pages`` table."""
    path = f"{data_dir}/{name}.parquet"
    files.require_paths(spark, {name: path})
    return spark.read.parquet(path)


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set used for evaluation. Null IDs are never held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training labels, excluding the holdout set."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the counts and digest of valid ``COUNTED_KINDS`` matches, plus all detected spans, per document.

    Spans are formatted as ``kind:start:end``. Counted kinds come first; learned kinds are named ``learned_<kind>``.
    """

    def to_sortable_span(span: Column) -> Column:
        name = F.when(
            span["learned"], F.concat(F.lit("learned_"), span["kind"])
        ).otherwise(span["kind"])
        rank = F.array_position(F.lit(list(COUNTED_KINDS)), name)
        text = F.concat_ws(":", name, span["start"], span["end"])
        return F.struct(
            (rank == 0).alias("is_added"),
            rank,
            name.alias("name"),
            span["start"],
            text.alias("text"),
        )

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter("listed", lambda span: span["name"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    findings_df = find_personal_data(read_table(spark, data_dir, "documents")).documents
    spans_df = findings_df.select(
        "doc_id",
        F.sort_array(F.transform("findings", to_sortable_span)).alias("listed"),
    )
    counted_spans = F.filter("listed", lambda span: ~span["is_added"])
    return spans_df.select(
        "doc_id",
        *map(count_matches, COUNTED_KINDS),
        _list_digest(counted_spans["text"]).alias("base_sha256"),
        F.array_join("listed.text", ",").alias("spans"),
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's words removed by 20-gram deduplication and the digest of the rest, space-joined."""
    deduped_df = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    normalized_text = F.trim(
        F.regexp_replace(
            "kept_text", r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))", " "
        )
    )
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity score, using a model trained without the holdout labels."""
    docs = read_table(spark, data_dir, "documents")
    scored_df = score_toxicity(
        docs, fit_toxicity(docs, training_labels(spark, data_dir))
    )
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to seekable, indexed WARC archives, read them back, and report each page's record.

    Sizes and digests are computed from the payloads read back. Revisit records inherit them from their response.
    ``output_dir`` should be a new directory, because any existing archives in it are also read.
    """
    archive_dir = resolve_output_folder(spark, output_dir)
    staging_dir, cleanup = files.create_temporary_folder(
        spark, get_checkpoint_folder(spark)
    )
    try:
        warc.write_pages(read_table(spark, data_dir, "pages"), f"{staging_dir}/streams")
        warc.normalize_archives(spark, f"{staging_dir}/streams", archive_dir)
    finally:
        cleanup()

    metrics = {
        "payload_bytes": F.octet_length("payload").cast("long"),
        "payload_digest": F.sha2("payload", 256),
    }
    records_df = materialize_result(
        warc.read_pages(spark, archive_dir).withColumns(metrics).drop("payload", "url")
    )
    responses_df = records_df.filter(F.col("record_type") == "response")
    payloads_df = responses_df.select(
        F.col("payload_digest").alias("stated_digest"), *metrics
    ).distinct()
    revisits_df = records_df.filter(F.col("record_type") == "revisit").drop(*metrics)
    resolved_df = responses_df.unionByName(
        salted_join(revisits_df, payloads_df, ["stated_digest"], "left")
    )
    return resolved_df.select("page_id", *metrics, "record_type", "refers_to")


def repetition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's repetition metrics and quality filter result."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    metrics_df = evaluate_repetition(read_table(spark, data_dir, "documents"))
    return metrics_df.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        "longest_repeat",
        "covered_fraction",
    )


def token_count_report(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = PIECE_TOKENIZER,
    limit: int = 4096,
) -> DataFrame:
    """Report each document's byte and token counts, and whether it exceeds the token limit."""
    counts_df = count_tokens(read_table(spark, data_dir, "documents"), tokenizer)
    return counts_df.select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )


def repeated_bytes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's bytes removed as duplicate 200-byte substrings and the digest of the rest."""
    deduped_df = remove_repeated_bytes(read_table(spark, data_dir, "documents"))
    n_spans = F.size("removed_spans").cast("long").alias("n_spans")
    return deduped_df.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def encoding_report(
    spark: SparkSession, data_dir: str, tokenizer: str = BYTE_TOKENIZER
) -> DataFrame:
    """Report each document's token count and the digests of its token IDs and decoded text."""
    return bpe.encode(
        read_table(spark, data_dir, "documents"), tokenizer, round_trip=True
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json("token_ids"), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 5-word shingle count and near-duplicate group at a Jaccard threshold of 0.75."""
    groups_df = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups_df.select("doc_id", "n_shingles", "component_id")


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's words covered by benchmark 13-grams, the matched items, and a contamination flag."""
    df = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _list_digest(F.col("item_ids")).alias("items_sha256"),
        "contaminated",
    )


def _list_digest(values: Column) -> Column:
    return F.sha2(F.array_join(values, ","), 256)
