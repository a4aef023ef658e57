"""Exact token counting using batch encoding. Only the counts are returned to Spark."""

import os
from abc import ABC, abstractmethod
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tillcast.llm.arrays import balanced_ranges, sliced_udf
from tillcast.llm.corpus import Corpus
from tillcast.llm.vocabularies import read_vocabulary

_SPACE_MARK = "▁"


def count_tokens(
    docs: DataFrame,
    tokenizer: str,
    batch_bytes: int = 1 << 18,
    piece_chars: int = 8_192,
) -> DataFrame:
    """Count tokens using a SentencePiece (``.model``) or Hugging Face (``.json``) tokenizer file.

    BOS, EOS and padding tokens are excluded, and nothing is truncated. Long texts are split at the first
    safe boundary after every ``piece_chars`` characters, and the chunks are encoded in batches of about
    ``batch_bytes``, so encoder memory usage is independent of text length. No shuffle is required.

    Rows are counted independently, regardless of ID. Null and empty texts have zero tokens. See also
    :class:`Corpus`. Adds ``n_bytes`` (UTF-8) and ``n_tokens``.
    """
    if min(batch_bytes, piece_chars) < 1:
        raise ValueError("Batches and pieces cannot be empty")
    corpus = Corpus(docs)
    counter_cls = (
        SentencePieceCounter
        if str(tokenizer).endswith(".model")
        else HuggingFaceCounter
    )
    count_udf = sliced_udf(
        counter_cls(read_vocabulary(tokenizer), batch_bytes, piece_chars).count,
        "bigint",
    )
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return corpus.restore(corpus.rows, n_bytes=n_bytes, n_tokens=count_udf("text"))


def load_json_tokenizer(vocabulary: bytes) -> Tokenizer:
    """Load a tokenizer without truncation or padding. Parallelism is off by default, as each task has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Disable the word cache: it outlives the model, so a reused worker would leak megabytes per task.
    if hasattr(tokenizer.model, "_resize_cache"):
        tokenizer.model._resize_cache(0)
    return tokenizer


class TokenCounter(ABC):
    """Base class for token counters. The tokenizer is loaded once per task."""

    def __init__(self, vocabulary: bytes, batch_bytes: int, piece_chars: int):
        self.vocabulary = vocabulary
        self.batch_bytes = batch_bytes
        self.piece_chars = piece_chars

    @abstractmethod
    def lengths(self, texts: list[str]) -> list[int]:
        """Return the token count of each text."""

    @abstractmethod
    def can_cut(self, text: str, pos: int) -> bool:
        """Return whether no token can span ``pos`` and later tokens need only one character of left context."""

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the token count of each text, splitting long texts into chunks."""
        entries = [
            (i, *chunk)
            for i, text in enumerate(texts.to_pylist())
            for chunk in self._pieces(text or "")
        ]
        text_idx, signs, chunks = zip(*entries)
        sizes = np.array([len(chunk.encode()) + 1 for chunk in chunks])
        batches = (
            list(chunks[start:end])
            for start, end in balanced_ranges(sizes, self.batch_bytes)
        )
        counts = np.zeros(len(texts), np.int64)
        np.add.at(
            counts,
            list(text_idx),
            np.concatenate([self.lengths(batch) for batch in batches]) * signs,
        )
        return pa.array(counts)

    def _pieces(self, text: str) -> Iterator[tuple[int, str]]:
        """Yield ``(sign, chunk)`` pairs whose signed token counts sum to the text's token count.

        A tokenizer may treat the start of its input specially, so consecutive chunks overlap by one
        character, and that character's own token count is subtracted.
        """
        start, pos = 0, self.piece_chars
        while pos < len(text):
            if self.can_cut(text, pos):
                yield 1, text[start:pos]
                yield -1, text[pos - 1]
                start, pos = pos - 1, pos + self.piece_chars
            else:
                pos += 1
        yield 1, text[start:]


class SentencePieceCounter(TokenCounter):
    """SentencePiece token counter. Splits only between characters that are not adjacent in any vocabulary piece."""

    @cached_property
    def _model(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.vocabulary)

    @cached_property
    def _neighbours(self) -> set[str]:
        pieces = self._model.id_to_piece(list(range(self._model.get_piece_size())))
        return {piece[i : i + 2] for piece in pieces for i in range(len(piece) - 1)}

    def lengths(self, texts: list[str]) -> list[int]:
        return [len(ids) for ids in self._model.encode(texts, num_threads=1)]

    def can_cut(self, text: str, pos: int) -> bool:
        if (
            text[pos - 1].isspace()
            or text[pos - 1 : pos + 1].replace(" ", _SPACE_MARK) in self._neighbours
        ):
            return False
        context = text[max(pos - 2, 0) : pos + 2]
        is_normalized = self._model.normalize(context).endswith(
            context.replace(" ", _SPACE_MARK)
        )
        return is_normalized and self._model.unk_id() not in self._model.encode(
            text[pos - 1]
        )


class HuggingFaceCounter(TokenCounter):
    """Hugging Face token counter. Splits between words, provided the pre-tokenizer also splits there."""

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return load_json_tokenizer(self.vocabulary)

    @cached_property
    def _splits_words(self) -> bool:
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if pre_tokenizer is None or any(
            " " in token.content or token.rstrip for token in added_tokens
        ):
            return False
        return len(pre_tokenizer.pre_tokenize_str("one two")) > 1

    def lengths(self, texts: list[str]) -> list[int]:
        return [
            len(encoding)
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def can_cut(self, text: str, pos: int) -> bool:
        return text[pos] == " " and text[pos - 1].isalnum() and self._splits_words
