"""Detect and redact personal data (PII) and credentials using regexes and bootstrapped context patterns.

Uses only built-in Spark functions, so no Python runs on the executors.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.llm.corpus import Corpus, coalesce_empty_array
from tillcast.llm.scratch import ScratchStorage, materialize_result
from tillcast.operators.skew import find_hot_keys, salted_join

_SECRET_PREFIX_REGEX = (
    r"""(?i:password|passwd|secret|token|api_key)["']? ?(?:= ?["']?|: ?["'])"""
)

# Regexes for the seed entities. Lookbehinds and possessive quantifiers keep matching linear in text length.
SEED_REGEXES = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "secret": rf"""{_SECRET_PREFIX_REGEX}[^\s"']{{6,}}+|A[KS]IA[A-Z0-9]{{16}}""",
}

# Candidate identifiers: six or more of these characters, including at least one digit or at sign.
CANDIDATE = "candidate"
_CANDIDATE_REGEX = r"(?<![\w.%+/@-])(?=[\w.%+/@-]*[0-9@])[\w.%+/@-]{5,}[A-Za-z0-9]"

# A text that fails this prefilter cannot match any seed or candidate regex.
_PREFILTER_REGEX = r"[0-9@=:]|A[KS]IA"
_CONTEXT_CHARS = 48
_FINDINGS_SCHEMA = "array<struct<start: bigint, end: bigint, kind: string, learned: boolean, confidence: double>>"


@dataclass(frozen=True)
class Bootstrapping:
    """Settings for bootstrapping context patterns.

    A pattern is trusted if it matches at least ``min_support`` known identifiers of one kind, and their
    summed confidence divided by (distinct values matched + 1) is at least ``min_confidence``.
    """

    rounds: int = 4
    min_support: int = 3
    min_confidence: float = 0.6


class PersonalData(NamedTuple):
    """Documents with their findings, and the trusted patterns (``pattern``, ``kind``, ``confidence``, ``support``)."""

    documents: DataFrame
    patterns: DataFrame


def find_personal_data(
    docs: DataFrame,
    config: Bootstrapping = Bootstrapping(),
    seeds: DataFrame | None = None,
) -> PersonalData:
    """Detect and redact identifiers, including those in formats that no seed regex covers.

    Seeds are the valid matches of ``SEED_REGEXES``, plus any known identifiers in ``seeds`` (``value``, ``kind``).
    The words around seeds and candidates define a bipartite graph of context patterns and distinct values.
    Each round scores patterns by the values they match, and values by the trusted patterns that match them,
    stopping early if no new values are found. A learned value is then reported wherever it occurs. Duplicate
    texts add no evidence. Ties between kinds go to the kind that sorts last alphabetically.

    A null text has no findings and stays null. See :class:`Corpus` for general input handling.

    Adds ``redacted_text`` and ``findings``, a sorted array of ``start`` and ``end`` (zero-based code point
    offsets, end exclusive), ``kind``, ``learned`` and ``confidence``. Seeds of different kinds may overlap;
    their union is redacted once.
    """
    if config.rounds < 1:
        raise ValueError("Bootstrapping needs at least one round")
    corpus = Corpus(docs)
    is_candidate = F.col("kind") == CANDIDATE
    with ScratchStorage() as scratch:
        mentions = scratch.store(_extract_mentions(corpus.keyed))
        seed_mentions = mentions.filter(~is_candidate)
        seed_values = seed_mentions.select("value", "kind")
        if seeds is not None:
            seed_values = seed_values.union(seeds.select("value", "kind").dropna())
        edges = scratch.store(
            mentions.select("value", F.explode("patterns").alias("pattern")).distinct()
        )
        entities, patterns = _bootstrap(edges, seed_values, config, scratch)

        learned_mentions = salted_join(
            mentions.filter(is_candidate).drop("kind"), entities, ["value"]
        )
        spans = seed_mentions.withColumns(
            {"learned": F.lit(False), "confidence": F.lit(1.0)}
        ).unionByName(learned_mentions.withColumn("learned", F.lit(True)))
        rows = corpus.attach(materialize_result(_spans_by_document(spans)))
        documents = corpus.restore(
            rows,
            findings=coalesce_empty_array("findings", _FINDINGS_SCHEMA),
            redacted_text=_redact_text(),
        )
        return PersonalData(documents, materialize_result(patterns))


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Extract valid seeds and the candidates that overlap no seed, with their offsets and context patterns."""
    regexes = SEED_REGEXES | {CANDIDATE: _CANDIDATE_REGEX}
    scan_exprs = [
        F.struct(
            F.lit(kind).alias("kind"),
            F.regexp_extract_all("text", F.lit(regex), 0).alias("match"),
            F.split("text", regex).alias("gap"),
        )
        for kind, regex in regexes.items()
    ]
    scanned = docs.filter(F.col("text").rlike(_PREFILTER_REGEX)).select(
        "row_key", F.inline(F.array(*scan_exprs))
    )
    matches_with_context = F.arrays_zip(
        "match", "gap", F.slice("gap", 2, F.size("match")).alias("next_gap")
    )
    matches = scanned.filter(F.size("match") > 0).select(
        "row_key", "kind", F.posexplode(matches_with_context)
    )
    match, gap = F.col("col.match"), F.col("col.gap")
    secret_prefix = F.when(
        F.col("kind") == "secret",
        F.regexp_extract(match, f"^{_SECRET_PREFIX_REGEX}", 0),
    ).otherwise("")
    matches = matches.filter(match.isNotNull()).select(
        "row_key",
        "kind",
        "pos",
        F.substr(match, F.length(secret_prefix) + 1).alias("value"),
        (F.length(gap) + F.length(match)).alias("chars"),
        (F.octet_length(gap) + F.octet_length(match)).alias("bytes"),
        F.right(F.concat(gap, secret_prefix), F.lit(_CONTEXT_CHARS)).alias("before"),
        F.left("col.next_gap", F.lit(_CONTEXT_CHARS)).alias("after"),
    )

    # Matches and the gaps between them cover the whole text, so cumulative lengths give the offsets.
    cumulative_window = (
        Window.partitionBy("row_key", "kind")
        .orderBy("pos")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    mentions = (
        matches.distinct()
        .repartition("row_key")
        .withColumns(
            {
                "end": F.sum("chars").over(cumulative_window),
                "byte_end": F.sum("bytes").over(cumulative_window),
            }
        )
        .filter(_is_valid(F.col("kind"), F.col("value")))
        .withColumn("start", F.col("end") - F.length("value"))
        .withColumn("byte_start", F.col("byte_end") - F.octet_length("value"))
    )

    is_seed = F.col("kind") != CANDIDATE
    doc_window = Window.partitionBy("row_key")
    last_seed_end = F.max(F.when(is_seed, F.col("end"))).over(
        doc_window.orderBy("start")
    )
    next_seed_start = F.min(F.when(is_seed, F.col("start"))).over(
        doc_window.orderBy(F.desc("start"))
    )
    overlaps_seed = F.coalesce(
        (last_seed_end > F.col("start")) | (next_seed_start < F.col("end")),
        F.lit(False),
    )
    filtered_mentions = mentions.withColumn("overlaps", overlaps_seed).filter(
        is_seed | ~F.col("overlaps")
    )
    patterns = _context_patterns(F.col("before"), F.col("after")).alias("patterns")
    return filtered_mentions.select(
        "row_key", "kind", "value", "start", "end", "byte_start", "byte_end", patterns
    )


def _is_valid(kind: Column, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    is_valid_ip = F.forall(
        F.split(value, r"\."),
        lambda octet: octet.rlike("^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"),
    )
    return (
        F.when(kind == "ip", is_valid_ip)
        .when(
            kind == "card",
            F.when(F.length(digits).between(16, 19), _passes_luhn(digits)).otherwise(
                False
            ),
        )
        .when(kind == "phone", F.length(digits).between(8, 15))
        .otherwise(True)
    )


def _passes_luhn(digits: Column) -> Column:
    def to_luhn_value(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 1, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    reversed_digits = F.regexp_extract_all(F.reverse(digits), F.lit("[0-9]"), 0)
    return (
        F.aggregate(
            F.transform(reversed_digits, to_luhn_value),
            F.lit(0),
            lambda acc, digit: acc + digit,
        )
        % 10
        == 0
    )


def _context_patterns(before: Column, after: Column) -> Column:
    """Build a mention's same-line context patterns: one word before, two words before, and one on each side."""
    word, separator = r"\p{L}+", r"[^\p{L}\n]{1,4}"
    left = F.regexp_substr(F.lower(before), F.lit(rf"{word}{separator}\z"))
    left_bigram = F.regexp_substr(
        F.lower(before), F.lit(rf"{word}{separator}{word}{separator}\z")
    )
    right = F.regexp_substr(F.lower(after), F.lit(f"^{separator}{word}"))
    placeholder = F.lit("{}")
    return F.array_compact(
        F.array(
            F.concat(left, placeholder),
            F.concat(left_bigram, placeholder),
            F.concat(left, placeholder, right),
        )
    )


def _bootstrap(
    edges: DataFrame, seeds: DataFrame, config: Bootstrapping, scratch: ScratchStorage
) -> tuple[DataFrame, DataFrame]:
    """Return the seed and learned values with their ``kind`` and ``confidence``, and the final trusted patterns."""
    hot_keys = {
        key: find_hot_keys(edges.groupBy(key).count(), [key])
        for key in ("value", "pattern")
    }
    seeds = entities = scratch.store(
        _likeliest_kind(seeds.withColumn("confidence", F.lit(1.0)))
    )
    entity_count = entities.count()
    for _ in range(config.rounds):
        labeled_edges = salted_join(
            edges, entities, ["value"], "left", hot_keys["value"], F.col("pattern")
        )
        patterns = scratch.store(_select_trusted_patterns(labeled_edges, config))
        trusted_edges = salted_join(
            edges, patterns, ["pattern"], "inner", hot_keys["pattern"], F.col("value")
        )
        # Combine pattern confidences with a noisy-OR, capped so that a learned value never outranks a seed.
        confidence = F.least(
            F.round(1 - F.exp(F.sum(F.log1p(-F.col("confidence")))), 6), F.lit(0.999)
        )
        scored_values = trusted_edges.groupBy("value", "kind").agg(
            confidence.alias("confidence")
        )
        entities = scratch.store(_likeliest_kind(seeds.unionByName(scored_values)))
        previous_count = entity_count
        entity_count = entities.count()
        if entity_count == previous_count:
            break
    return entities, patterns


def _select_trusted_patterns(
    labeled_edges: DataFrame, config: Bootstrapping
) -> DataFrame:
    kind_stats = labeled_edges.groupBy("pattern", "kind").agg(
        F.round(F.sum("confidence"), 6).alias("weight"), F.count("*").alias("support")
    )
    pattern_stats = kind_stats.groupBy("pattern").agg(
        F.max(F.struct("weight", "kind", "support")).alias("best"),
        F.sum("support").alias("framed"),
    )
    confidence = (F.col("best.weight") / (F.col("framed") + 1)).alias("confidence")
    return pattern_stats.select(
        "pattern", "best.kind", confidence, "best.support"
    ).filter(
        (F.col("support") >= config.min_support)
        & (F.col("confidence") >= config.min_confidence)
    )


def _likeliest_kind(scored_values: DataFrame) -> DataFrame:
    best = scored_values.groupBy("value").agg(
        F.max(F.struct("confidence", "kind")).alias("best")
    )
    return best.select("value", "best.kind", "best.confidence")


def _spans_by_document(spans: DataFrame) -> DataFrame:
    """Aggregate each document's findings and ``masks``, the byte ranges to keep before each placeholder."""
    span_window = Window.partitionBy("row_key").orderBy("start", F.desc("end"), "kind")
    previous_end = F.max("byte_end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = spans.withColumn("masked_to", F.coalesce(previous_end, F.lit(0)))
    mask = F.when(
        F.col("byte_start") >= F.col("masked_to"),
        F.struct("masked_to", "byte_start", "kind"),
    )
    return spans.groupBy("row_key").agg(
        F.sort_array(
            F.collect_list(F.struct("start", "end", "kind", "learned", "confidence"))
        ).alias("findings"),
        F.sort_array(F.collect_list(mask)).alias("masks"),
        F.max("byte_end").alias("rest"),
    )


def _redact_text() -> Column:
    """Return the text with its findings replaced by placeholders.

    The text is cast to binary once and sliced by byte offset, because locating a code point requires a scan.
    """

    def apply_masks(text_bytes: Column) -> Column:
        def render_segment(mask: Column) -> Column:
            prefix_length = (mask["byte_start"] - mask["masked_to"]).cast("int")
            prefix = F.substr(
                text_bytes, (mask["masked_to"] + 1).cast("int"), prefix_length
            ).cast("string")
            return F.concat(prefix, F.lit("["), F.upper(mask["kind"]), F.lit("]"))

        suffix = F.substr(text_bytes, (F.col("rest") + 1).cast("int")).cast("string")
        return F.concat(F.array_join(F.transform("masks", render_segment), ""), suffix)

    redacted = F.transform(F.array(F.col("text").cast("binary")), apply_masks)[0]
    return F.when(F.col("masks").isNull(), F.col("text")).otherwise(redacted)
