"""Byte-level BPE encoding via a join on distinct words, and decoding via a token-to-bytes lookup table."""

import json
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.errors import InputError
from tillcast.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    flatten_lists,
    isin_bytes,
    to_list_array,
    counts_to_offsets,
    sliced_udf,
    iter_slices,
    to_struct_array,
)
from tillcast.llm.corpus import Corpus
from tillcast.llm.scratch import ScratchStorage, materialize_result
from tillcast.llm.token_counts import load_json_tokenizer
from tillcast.llm.vocabularies import read_vocabulary
from tillcast.llm.words import WHITESPACE
from tillcast.operators.skew import find_hot_keys, salted_join

# Maximum length of a broadcast word. This caps each entry at 170 bytes, including its token ids.
MAX_FREQUENT_WORD_BYTES = 32
MAX_FREQUENT_WORDS = (1 << 21) - 1

_ALPHANUMERIC = (string.ascii_letters + string.digits).encode()
_SLICE_BYTES = 4 << 20
_SLICE_IDS = 1 << 18


def encode(
    docs: DataFrame,
    tokenizer: str,
    frequent_words: int = 300_000,
    round_trip: bool = False,
) -> DataFrame:
    """Add ``token_ids``, matching the tokenizers library's output without added special tokens or truncation.

    Texts are split into words, and each distinct word in the corpus is encoded once. The token ids are then
    joined back by position. The most frequent words (at most ``frequent_words``) make up most of any text and
    would be hot keys, so they are broadcast; the rest use a shuffle join. This limit does not affect the result.
    ``round_trip`` also adds ``decoded_text`` in the same pass, matching the output of :func:`decode`.

    Rows are encoded independently, regardless of ``doc_id``. Null or empty text produces no tokens. See
    :class:`Corpus` for the shared input/output contract. The tokenizer must be a byte-level BPE that does
    not modify its input.
    """
    if not 0 <= frequent_words <= MAX_FREQUENT_WORDS:
        raise ValueError(f"Between 0 and {MAX_FREQUENT_WORDS} words can be broadcast")
    corpus = Corpus(docs)
    vocabulary = read_vocabulary(tokenizer)
    config = _byte_level_definition(vocabulary)
    added_token_chars = "".join(token["content"] for token in config["added_tokens"])
    punctuation = "".join(
        char for char in string.punctuation if char not in added_token_chars
    ).encode()
    decode_table = _build_decode_table(config)
    id_dtype = np.dtype("<u2" if len(decode_table) <= 1 << 16 else "<u4")

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for (texts,) in iter_slices(batch.columns, _SLICE_BYTES):
                yield pa.record_batch(
                    _split(texts, punctuation)[0].value_counts().flatten(),
                    names=["word", "count"],
                )

    def encode_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = load_json_tokenizer(vocabulary)
        for batch in batches:
            for (words,) in iter_slices([batch], 1 << 16):
                encodings = encoder.encode_batch_fast(
                    words.cast(pa.string()).to_pylist(), add_special_tokens=False
                )
                ids, offsets = flatten_lists(
                    pa.array(
                        [encoding.ids for encoding in encodings], pa.list_(pa.int64())
                    )
                )
                yield to_binary_array(
                    ids.to_numpy().astype(id_dtype).view(np.uint8),
                    offsets * id_dtype.itemsize,
                )

    def extract_rare_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts, row_keys in iter_slices(batch.columns, _SLICE_BYTES):
                words, offsets = _split(texts, punctuation)
                rare = np.flatnonzero(
                    _lookup_word_ids(words, frequent_bc.value["word"]) == 0
                )
                text_idx = np.searchsorted(offsets, rare, "right") - 1
                yield pa.record_batch(
                    {
                        "row_key": row_keys.take(text_idx),
                        "position": rare - offsets[text_idx],
                        "word": words.take(rare),
                    }
                )

    def pack_word_ids(texts: pa.Array) -> pa.Array:
        words, offsets = _split(texts, punctuation)
        return _encode_varints(
            _lookup_word_ids(words, frequent_bc.value["word"]), offsets
        )

    def merge_ids(packed: pa.Array, rare_ids: pa.Array) -> pa.Array:
        word_ids, offsets = _decode_varints(packed)
        lookup = frequent_bc.value["ids"]
        indices = word_ids - 1
        indices[word_ids == 0] = len(lookup) + np.arange(
            np.count_nonzero(word_ids == 0)
        )
        data, starts = flatten_bytes(
            pa.concat_arrays([lookup, rare_ids.flatten().cast(lookup.type)]).take(
                indices
            )
        )
        ids = to_list_array(
            data.view(id_dtype).astype(np.int32), starts[offsets] // id_dtype.itemsize
        )
        decoded = (
            _decode_token_ids(ids, decode_table)
            if round_trip
            else pa.nulls(len(ids), pa.string())
        )
        return to_struct_array(token_ids=ids, decoded_text=decoded)

    with ScratchStorage() as scratch:
        counts = corpus.rows.select("text").mapInArrow(
            count_words, "word binary, count bigint"
        )
        counts = counts.groupBy("word").agg(F.sum("count").alias("count"))
        word_table = scratch.store(
            counts.withColumn("ids", F.arrow_udf(encode_words, "binary")("word"))
        )
        is_frequent = _frequent_word_filter(word_table, frequent_words)
        top_words = (
            word_table.filter(is_frequent).toArrow().sort_by([("count", "descending")])
        )
        frequent_bc = corpus.spark.sparkContext.broadcast(
            {c: top_words[c].combine_chunks() for c in ("word", "ids")}
        )

        rare_words = corpus.keyed.select("text", "row_key")
        rare_words = rare_words.mapInArrow(
            extract_rare_words, "row_key bigint, position bigint, word binary"
        )
        rare_lookup = word_table.filter(~is_frequent)
        joined = salted_join(
            rare_words,
            rare_lookup.drop("count"),
            ["word"],
            hot=find_hot_keys(rare_lookup, ["word"]),
        )
        joined = joined if corpus.has_unique_ids else joined.distinct()
        ordered_ids = F.sort_array(F.collect_list(F.struct("position", "ids")))["ids"]
        rare_ids_by_row = materialize_result(
            joined.groupBy("row_key").agg(ordered_ids.alias("rare_ids"))
        )

    # Pack each text as a list of word ids, a third of its size, before joining it to its rare words' token ids.
    packed_rows = corpus.keyed.withColumn(
        "numbers", sliced_udf(pack_word_ids, "binary", _SLICE_BYTES)("text")
    )
    encoded = sliced_udf(
        merge_ids, "token_ids array<int>, decoded_text string", _SLICE_IDS
    )("numbers", "rare_ids")
    rows = corpus.attach(rare_ids_by_row, packed_rows).withColumn("encoded", encoded)
    result_columns = ["token_ids", "decoded_text"] if round_trip else ["token_ids"]
    return corpus.restore(
        rows, **{name: F.col("encoded")[name] for name in result_columns}
    )


def decode(token_ids: Column | str, tokenizer: str) -> Column:
    """Decode a column of token id arrays, including special tokens, matching the tokenizers library's output.

    Ids are resolved map-side against a lookup table that is no larger than the tokenizer file. Null and
    unknown ids are skipped, a null array decodes to an empty string, and invalid UTF-8 becomes U+FFFD.
    """
    decode_table = _build_decode_table(
        _byte_level_definition(read_vocabulary(tokenizer))
    )
    return sliced_udf(
        lambda id_lists: _decode_token_ids(id_lists, decode_table), "string", _SLICE_IDS
    )(token_ids)


def _decode_token_ids(id_lists: pa.Array, decode_table: pa.Array) -> pa.Array:
    ids, offsets = flatten_lists(id_lists)
    ids = ids.fill_null(-1).to_numpy()
    data, starts = flatten_bytes(
        decode_table.take(pa.array(ids, mask=(ids < 0) | (ids >= len(decode_table))))
    )
    texts = to_binary_array(data, starts[offsets]).to_pylist()
    return pa.array([text.decode(errors="replace") for text in texts], pa.string())


def _build_decode_table(config: dict) -> pa.Array:
    """Return the bytes of each token, indexed by token id."""
    tokens = {token_id: token for token, token_id in config["model"]["vocab"].items()}
    tokens |= {token["id"]: token["content"] for token in config["added_tokens"]}
    # Byte-level vocabularies map visible Latin-1 bytes to themselves and the rest to code points from U+0100.
    remapped = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    char_to_byte = {
        chr(256 + remapped.index(byte) if byte in remapped else byte): byte
        for byte in range(256)
    }

    def token_to_bytes(token: str) -> bytes:
        return (
            bytes(map(char_to_byte.get, token))
            if char_to_byte.keys() >= set(token)
            else token.encode()
        )

    return pa.array(
        [
            token_to_bytes(tokens.get(token_id, ""))
            for token_id in range(max(tokens) + 1)
        ],
        pa.binary(),
    )


def _byte_level_definition(vocabulary: bytes) -> dict:
    """Parse the tokenizer config and validate that it encodes each word independently of its context."""
    config = json.loads(vocabulary)
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    is_context_dependent = pre_tokenizer.get("add_prefix_space") or any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or any(map(str.isspace, token["content"]))
        for token in config["added_tokens"]
    )
    if (
        not is_byte_level
        or is_context_dependent
        or config["normalizer"]
        or config["model"].get("dropout")
    ):
        raise InputError(
            "Only a byte-level BPE without normalizer, prefix space or dropout encodes word by word"
        )
    return config


def _split(texts: pa.Array, punctuation: bytes) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, keeping leading whitespace. Return the words and each text's offset into them.

    Only splits where the tokenizer also would, regardless of its Unicode version: at the start of ASCII
    whitespace, between an ASCII letter or digit and punctuation, and after a single line feed. The tokenizer
    applies any remaining splits when it encodes the word.
    """
    data, text_starts = flatten_bytes(texts)
    is_space = isin_bytes(data, WHITESPACE)
    is_alphanumeric = isin_bytes(data, _ALPHANUMERIC)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (is_space[1:] & ~is_space[:-1]) | (
        isin_bytes(data, punctuation)[1:] & is_alphanumeric[:-1]
    )
    # All non-ASCII whitespace starts with one of these UTF-8 lead bytes, and the run may continue in ASCII.
    is_boundary[2:] &= data[:-1] != 0xC2
    is_boundary[3:] &= ~isin_bytes(data, b"\xe1\xe2\xe3")[:-2]
    is_boundary[1:-1] |= (
        is_boundary[:-2] & (data[:-1] == ord("\n")) & is_alphanumeric[1:]
    )
    is_boundary[text_starts] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, text_starts)


def _frequent_word_filter(word_table: DataFrame, limit: int) -> Column:
    """Build a predicate that selects at most ``limit`` of the most frequent words short enough to broadcast."""
    is_short = F.octet_length("word") <= MAX_FREQUENT_WORD_BYTES
    histogram = (
        word_table.filter(is_short).groupBy(F.col("count").alias("occurrences")).count()
    )
    min_occurrences, num_words = None, 0
    for occurrences, count in (
        histogram.orderBy(F.desc("occurrences")).limit(limit).collect()
    ):
        num_words += count
        if num_words > limit:
            break
        min_occurrences = occurrences
    return (
        F.lit(False)
        if min_occurrences is None
        else is_short & (F.col("count") >= min_occurrences)
    )


def _lookup_word_ids(words: pa.Array, frequent_words: pa.Array) -> np.ndarray:
    """Return each word's 1-based index in ``frequent_words``, or 0 if it is absent."""
    return pc.index_in(words, value_set=frequent_words).fill_null(-1).to_numpy() + 1


def _encode_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode lists of integers below 2**21 as little-endian base-128 varints, with a high continuation bit."""
    starts = counts_to_offsets(1 + (values >= 1 << 7) + (values >= 1 << 14))
    data = np.zeros(starts[-1] + 2, np.uint8)
    for byte_idx in (2, 1, 0):
        shifted = values >> (7 * byte_idx)
        data[starts[:-1] + byte_idx] = (shifted & 127) | ((shifted > 127) << 7)
    return to_binary_array(data, starts[offsets])


def _decode_varints(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, list_starts = flatten_bytes(packed)
    boundaries = np.concatenate([[0], np.flatnonzero(data < 128) + 1])
    payload = np.append(data & 127, [0, 0]).astype(np.int32)
    starts = boundaries[:-1]
    widths = np.diff(boundaries)
    values = sum(
        (payload[starts + byte_idx] << (7 * byte_idx)) * (widths > byte_idx)
        for byte_idx in range(3)
    )
    return values, np.searchsorted(boundaries, list_starts)
