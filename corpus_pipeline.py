"""Convert raw documents to token ids: filter toxic text, deduplicate, decontaminate, mask PII and tokenize.

Every stage takes a Spark session, the output of the previous stage and the input table directory. All but the
last preserve the input columns. An empty input produces an empty output, and extra columns are passed through
regardless of their names.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm import bpe
from tillcast.llm.corpus import Corpus
from tillcast.llm.decontamination import find_contamination
from tillcast.llm.jaccard_join import drop_near_duplicates
from tillcast.llm.personal_data import find_personal_data
from tillcast.llm.reports import BYTE_TOKENIZER, read_table, training_labels
from tillcast.llm.scratch import ScratchStorage
from tillcast.llm.toxicity import fit_toxicity, score_toxicity
from tillcast.sources.workspace import releasing_intermediates


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a model fitted on the training labels. Null and empty texts match no terms and are kept."""
    model = fit_toxicity(docs, training_labels(spark, sf_dir))
    is_toxic = (F.col("predicted") == 1) & (F.size("hits") > 0)
    return _filter_by_result(~is_toxic, docs, lambda df: score_toxicity(df, model))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop duplicate rows and keep the smallest id per near-duplicate cluster. Texts without words are not clustered."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Null and empty texts are kept."""
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    return _filter_by_result(
        ~F.col("contaminated"), docs, lambda df: find_contamination(df, benchmark_df)
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and update ``n_chars`` where the text changed. Null texts stay null."""
    corpus = Corpus(docs)
    redacted_df = find_personal_data(corpus.rows).documents
    if "n_chars" in docs.columns:
        redacted_length = F.length("redacted_text").cast(
            docs.schema["n_chars"].dataType
        )
        redacted_df = corpus.update(
            redacted_df, "n_chars", redacted_length, where=F.size("findings") > 0
        )
    return corpus.restore(redacted_df.withColumn("text", F.col("redacted_text")))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trips`` (the ids decode to the text). Null text is treated as empty."""
    corpus = Corpus(docs)
    return corpus.restore(
        bpe.encode(corpus.rows, BYTE_TOKENIZER, round_trip=True),
        token_ids=F.col("token_ids"),
        n_tokens=F.size("token_ids").cast("long"),
        round_trips=F.col("decoded_text") == F.coalesce("text", F.lit("")),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_personal_data),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each output is materialized as Parquet and deleted once the next is written."""
    docs = read_table(spark, sf_dir, "documents")
    scratch = ScratchStorage()
    for _, stage in STAGES:
        with releasing_intermediates():
            previous_docs, docs = docs, scratch.store(stage(spark, docs, sf_dir))
        scratch.drop(previous_docs)
    return docs


def _filter_by_result(
    condition: Column, docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Filter documents on the operator's output. Input columns are packed first so the output cannot overwrite them."""
    corpus = Corpus(docs)
    return corpus.restore(operator(corpus.rows).filter(condition))
