"""Toxicity scoring based on exact and fuzzy lexicon matches and their surrounding context."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    offsets_to_parent_indices,
    run_start_mask,
    sliced_udf,
    iter_slices,
    to_struct_array,
)
from tillcast.llm.corpus import Corpus
from tillcast.llm.fuzzy import MAX_TERM_LETTERS, LexiconTrie
from tillcast.llm.scratch import ScratchStorage
from tillcast.llm.words import ASCII_NON_ALPHANUMERIC, Words, split_words

# Common English insults used to seed the lexicon.
SEED_TERMS = (
    "asshole",
    "bastard",
    "cretin",
    "dumbass",
    "idiot",
    "imbecile",
    "loser",
    "moron",
    "scum",
    "stupid",
)

# English, German, French and Spanish cue words for reported speech or negation, and for second-person address.
REPORTING_WORDS = (
    "said",
    "says",
    "wrote",
    "called",
    "quoted",
    "word",
    "term",
    "slur",
    "not",
    "never",
    "sagte",
    "schrieb",
    "nannte",
    "wort",
    "dit",
    "écrit",
    "mot",
    "dijo",
    "escribió",
    "llamó",
    "palabra",
)
ADDRESSING_WORDS = (
    "you",
    "your",
    "yourself",
    "du",
    "dich",
    "dein",
    "tu",
    "toi",
    "vous",
    "tú",
    "eres",
    "usted",
)

# Log-odds feature weights for the untrained model.
PRIOR_WEIGHTS = {
    "constant": -3.0,
    "exact": 2.0,
    "misspelled": 1.5,
    "quoted": 0.2,
    "addressed": 1.5,
    "density": 2.5,
}

_LEETSPEAK_TABLE = bytes.maketrans(b"013457@$", b"oieastas")
_SEPARATORS = ASCII_NON_ALPHANUMERIC.translate(None, b"@$*")
_HITS_SCHEMA = (
    "array<struct<position: bigint, term: string, distance: bigint, quoted: boolean>>"
)
_SLICE_BYTES = 4 << 20

# The density feature saturates at one term per this many words.
_DENSE_WORDS = 50


@dataclass(frozen=True)
class ToxicityModel:
    """A weighted lexicon, an allowlist of benign near matches, and the feature weights.

    A term counts as quoted if it appears between quotation marks on the same line, on a line starting with
    ``>``, or within ``context_words`` after a reporting word. Otherwise it counts as abusive, with extra weight
    if it is within ``context_words`` of a second-person word.
    """

    lexicon: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(SEED_TERMS, 1.0)
    )
    harmless: Sequence[str] = ()
    weights: Mapping[str, float] = field(default_factory=PRIOR_WEIGHTS.copy)
    context_words: int = 4

    @cached_property
    def trie(self) -> LexiconTrie:
        """A trie of the lexicon terms, normalized the same way as input words."""
        return LexiconTrie(
            _normalize(pa.array(list(self.lexicon), pa.string())).to_pylist()
        )

    def examine(self, text_col: str) -> Column:
        """Extract ``features`` (in ``PRIOR_WEIGHTS`` order) and the underlying ``hits`` from a text column."""
        return sliced_udf(
            self._examine, f"features array<double>, hits {_HITS_SCHEMA}", _SLICE_BYTES
        )(text_col)

    def _examine(self, texts: pa.Array) -> pa.Array:
        words, word_ids, vocabulary = _read(texts)
        term_ids, distances = self.trie.match(vocabulary)
        term_ids[(distances > 0) & _is_in(vocabulary, self.harmless)] = -1
        hit_positions = np.flatnonzero((term_ids >= 0)[word_ids])
        text_idx = np.searchsorted(words.offsets, hit_positions, "right") - 1
        term_idx = term_ids[word_ids[hit_positions]]
        distance = distances[word_ids[hit_positions]]

        def has_cue(cues: Sequence[str], lookahead: int) -> np.ndarray:
            cue_positions = np.flatnonzero(_is_in(vocabulary, cues)[word_ids])
            starts = np.maximum(
                hit_positions - self.context_words, words.offsets[text_idx]
            )
            ends = np.minimum(
                hit_positions + lookahead + 1, words.offsets[text_idx + 1]
            )
            return np.searchsorted(cue_positions, ends) > np.searchsorted(
                cue_positions, starts
            )

        hit_weights = np.array(list(self.lexicon.values()), float)[term_idx] / (
            1 + distance / 2
        )
        is_quoted = _in_quotation(words.data, words.starts[hit_positions]) | has_cue(
            REPORTING_WORDS, 0
        )
        is_addressed = ~is_quoted & has_cue(ADDRESSING_WORDS, self.context_words)
        feature_masks = [
            ~is_quoted & (distance == 0),
            ~is_quoted & (distance > 0),
            is_quoted,
            is_addressed,
        ]
        totals = [
            np.bincount(text_idx, hit_weights * mask, len(texts))
            for mask in feature_masks
        ]
        density = np.minimum(
            1.0, _DENSE_WORDS * (totals[0] + totals[1]) / np.maximum(words.counts, 1)
        )
        features = np.stack([np.ones(len(texts)), *np.log1p(totals), density], axis=1)
        hits = to_struct_array(
            position=hit_positions - words.offsets[text_idx],
            term=pa.array(list(self.lexicon), pa.string()).take(term_idx),
            distance=distance,
            quoted=is_quoted,
        )
        return to_struct_array(
            features=to_list_array(
                features.ravel(), np.arange(len(texts) + 1) * features.shape[1]
            ),
            hits=to_list_array(hits, np.searchsorted(hit_positions, words.offsets)),
        )


@dataclass(frozen=True)
class TrainingConfig:
    """Training size limits and thresholds for adding a word to the lexicon.

    Up to ``max_rows`` labelled documents are sampled by ID hash. A term needs a precision of at least
    ``min_precision`` for the toxic class and a log-likelihood ratio of at least ``min_evidence`` against the
    base rate. Each toxic document splits one unit of credit among its candidate terms, and a term needs
    ``min_credit`` in total, which filters out rare words from a few similar documents.
    """

    max_rows: int = 50_000
    max_terms: int = 2_000
    max_harmless: int = 50_000
    min_precision: float = 0.7
    min_evidence: float = 7.5
    min_credit: float = 0.5


def score_toxicity(docs: DataFrame, model: ToxicityModel | None = None) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 if the score is at least 0.5) and ``hits``, without a shuffle.

    Each hit holds the word's ``position``, the matched ``term``, the edit ``distance`` and a ``quoted`` flag.
    Scores depend only on the text, so identical texts get the same score. Null and empty texts score the same
    as texts with no hits. The default model uses the seed terms and prior weights. See also :class:`Corpus`.
    """
    corpus, model = Corpus(docs), model or ToxicityModel()
    features_df = corpus.rows.withColumn("seen", model.examine("text"))
    log_odds = sum(
        F.col("seen.features")[i] * model.weights[name]
        for i, name in enumerate(PRIOR_WEIGHTS)
    )
    score = 1 / (1 + F.exp(-log_odds))
    return corpus.restore(
        features_df,
        score=score,
        predicted=(score >= 0.5).cast("int"),
        hits=F.col("seen.hits"),
    )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Learn the lexicon, benign near matches and feature weights from ``labels`` (``doc_id``, ``toxic``).

    Null IDs and labels are ignored, and an ID is toxic if any of its labels is. Exact duplicates and
    most near duplicates count once. Returns the untrained model unless both classes are present.
    """
    with ScratchStorage() as scratch:
        sample_df = scratch.store(
            _labelled_sample(Corpus(docs).rows, labels, config.max_rows)
        )
        toxic_rate = sample_df.agg(F.avg(F.col("toxic").cast("int"))).first()[0]
        if not toxic_rate or toxic_rate == 1:
            return ToxicityModel()
        counts_df = sample_df.mapInArrow(
            _count_document_frequencies, "word string, toxic bigint, clean bigint"
        )
        counts_df = scratch.store(
            counts_df.groupBy("word").agg(
                *[F.sum(name).alias(name) for name in ("toxic", "clean")]
            )
        )
        model = ToxicityModel(
            dict.fromkeys(SEED_TERMS, 1.0)
            | _learn_toxic_terms(sample_df, counts_df, toxic_rate, config)
        )
        model = replace(
            model,
            harmless=_find_benign_near_matches(
                counts_df, model.trie, config.max_harmless
            ),
        )
        examples = sample_df.select(
            model.examine("text")["features"].alias("features"), "toxic"
        ).toArrow()
    features = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(examples), -1)
    )
    weights = _fit_logistic_regression(features, examples["toxic"].to_numpy())
    return replace(model, weights=dict(zip(PRIOR_WEIGHTS, weights.round(8).tolist())))


def _read(texts: pa.Array) -> tuple[Words, np.ndarray, pa.Array]:
    """Tokenize the texts and return the words, their vocabulary indices, and the normalized vocabulary."""
    # Replace typographic quotes with ASCII quotes, and other non-ASCII punctuation with spaces.
    texts = pc.replace_substring_regex(texts, "[«»“”„]", '"')
    texts = pc.replace_substring_regex(
        texts, r"[\x{A0}-\x{BF}\x{2000}-\x{200A}\x{2010}-\x{205F}]", " "
    )
    words = split_words(texts, _SEPARATORS)
    word_ids, vocabulary = words.encoded()
    normalized = _normalize(vocabulary.cast(pa.string())).dictionary_encode()
    return words, normalized.indices.to_numpy()[word_ids], normalized.dictionary


def _normalize(words: pa.Array) -> pa.Array:
    """Lowercase words, strip leading and trailing symbols, and convert leetspeak to letters."""
    data, offsets = flatten_bytes(
        pc.ascii_ltrim(pc.ascii_rtrim(pc.utf8_lower(words), "@$*"), "@*")
    )
    return to_binary_array(
        np.frombuffer(data.tobytes().translate(_LEETSPEAK_TABLE), np.uint8), offsets
    ).cast(pa.string())


def _is_in(vocabulary: pa.Array, words: Sequence[str]) -> np.ndarray:
    return pc.is_in(vocabulary, value_set=pa.array(words, pa.string())).to_numpy(
        zero_copy_only=False
    )


def _in_quotation(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return a mask of the positions that are between quotation marks on one line, or in a ``>`` blockquote."""
    line_starts = np.concatenate([[0], np.flatnonzero(data == ord("\n")) + 1])
    line_idx = np.searchsorted(line_starts, positions, "right") - 1
    quote_positions = np.flatnonzero(data == ord('"'))
    start_rank, rank, end_rank = (
        np.searchsorted(quote_positions, pos)
        for pos in (line_starts[line_idx], positions, line_starts[line_idx + 1])
    )
    return (((rank - start_rank) % 2 == 1) & (end_rank > rank)) | (
        data[line_starts[line_idx]] == ord(">")
    )


def _labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows of ``text`` and ``toxic``, deduplicated by ID and then by class and MinHash."""

    def compute_minhash(texts: pa.Array) -> pa.Array:
        text_idx, (hashes,) = split_words(texts, lower=True).shingles(5)
        min_hashes = np.full(len(texts), np.iinfo(np.int64).max)
        np.minimum.at(min_hashes, text_idx, hashes)
        return pa.array(min_hashes)

    valid_labels_df = labels.select(
        F.col("doc_id").cast("long"), F.col("toxic").cast("boolean")
    ).dropna()
    valid_labels_df = valid_labels_df.groupBy("doc_id").agg(
        F.max("toxic").alias("toxic")
    )
    sampled_labels_df = F.broadcast(
        valid_labels_df.orderBy(F.xxhash64("doc_id")).limit(max_rows)
    )
    labelled_df = (
        docs.join(sampled_labels_df, "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
    )
    labelled_df = labelled_df.withColumn(
        "likeness", sliced_udf(compute_minhash, "bigint")("text")
    )
    return (
        labelled_df.groupBy("likeness", "toxic")
        .agg(F.min_by("text", "doc_id").alias("text"))
        .select("text", "toxic")
    )


def _distinct_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the distinct (text index, word ID) pairs and the vocabulary that the word IDs index into."""
    words, word_ids, vocabulary = _read(texts)
    pairs = np.sort((offsets_to_parent_indices(words.offsets) << 32) | word_ids)
    pairs = pairs[run_start_mask(pairs)]
    return pairs >> 32, pairs & 0xFFFFFFFF, vocabulary


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts, labels in iter_slices(batch.columns, _SLICE_BYTES):
            text_idx, word_ids, vocabulary = _distinct_words(texts)
            is_toxic = labels.to_numpy(zero_copy_only=False)[text_idx]
            counts = [
                np.bincount(word_ids[mask], minlength=len(vocabulary))
                for mask in (is_toxic, ~is_toxic)
            ]
            yield pa.record_batch(
                [vocabulary, *counts], names=["word", "toxic", "clean"]
            )


def _learn_toxic_terms(
    sample_df: DataFrame,
    counts_df: DataFrame,
    toxic_rate: float,
    config: TrainingConfig,
) -> dict[str, float]:
    """Select words that predict toxicity and map each to its smoothed precision."""
    n_toxic, n_clean = F.col("toxic"), F.col("clean")
    precision = F.try_divide(n_toxic, n_toxic + n_clean)
    clean_llr = F.when(
        n_clean > 0, n_clean * F.log((1 - precision) / (1 - toxic_rate))
    ).otherwise(0.0)
    scored_df = counts_df.withColumn(
        "evidence", n_toxic * F.log(precision / toxic_rate) + clean_llr
    ).filter(
        F.length("word").between(1, MAX_TERM_LETTERS)
        & (precision >= max(config.min_precision, toxic_rate))
        & (F.col("evidence") >= config.min_evidence)
    )
    candidates = (
        scored_df.orderBy(F.desc("evidence"), "word")
        .limit(10 * config.max_terms)
        .collect()
    )
    candidate_words = pa.array([row.word for row in candidates], pa.string())

    def allocate_credit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for (texts,) in iter_slices(batch.columns):
                text_idx, word_ids, vocabulary = _distinct_words(texts)
                candidate_idx = (
                    pc.index_in(vocabulary, value_set=candidate_words)
                    .fill_null(-1)
                    .to_numpy()[word_ids]
                )
                text_idx = text_idx[candidate_idx >= 0]
                candidate_idx = candidate_idx[candidate_idx >= 0]
                yield pa.record_batch(
                    {
                        "candidate": candidate_idx,
                        "credit": 1 / np.bincount(text_idx)[text_idx],
                    }
                )

    credits_df = (
        sample_df.filter("toxic")
        .select("text")
        .mapInArrow(allocate_credit, "candidate int, credit double")
    )
    credit_by_candidate = dict(
        credits_df.groupBy("candidate").agg(F.round(F.sum("credit"), 6)).collect()
    )
    selected = [
        row
        for i, row in enumerate(candidates)
        if credit_by_candidate[i] >= config.min_credit
    ]
    return {
        row.word: row.toxic / (row.toxic + row.clean + 1)
        for row in selected[: config.max_terms]
    }


def _find_benign_near_matches(
    counts_df: DataFrame, trie: LexiconTrie, limit: int
) -> tuple[str, ...]:
    """Return the most frequent words that fuzzy-match a term but occur mostly in non-toxic documents."""
    is_near_match = sliced_udf(
        lambda words: pa.array(trie.match(words)[1] > 0), "boolean"
    )
    benign_df = counts_df.filter(
        (F.col("clean") >= 2) & (F.col("clean") > F.col("toxic"))
    ).filter(is_near_match("word"))
    return tuple(
        row.word
        for row in benign_df.orderBy(F.desc("clean"), "word").limit(limit).collect()
    )


def _fit_logistic_regression(features: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    """Fit a logistic regression using damped Newton steps, with L2 regularization towards the prior weights."""
    prior = np.array(list(PRIOR_WEIGHTS.values()))

    def loss(weights: np.ndarray) -> float:
        log_odds = features @ weights
        return (np.logaddexp(0, log_odds) - is_toxic * log_odds).sum() + (
            (weights - prior) ** 2
        ).sum() / 2

    weights = prior
    for _ in range(100):
        probs = 1 / (1 + np.exp(-features @ weights))
        hessian = (features.T * (probs * (1 - probs))) @ features + np.eye(len(prior))
        step = np.linalg.solve(
            hessian, features.T @ (probs - is_toxic) + weights - prior
        )
        while loss(weights - step) > loss(weights) + 1e-9:
            step /= 2
        weights = weights - step
        if np.abs(step).max() < 1e-9:
            break
    return weights
