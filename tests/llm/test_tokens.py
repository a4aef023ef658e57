"""Tests comparing token counts, encoding and decoding with the reference tokenizer libraries."""

import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.brute_force import tokenizer_path
from tests.llm.odd_corpus import documents
from tillcast.errors import InputError, MissingDataError
from tillcast.llm import bpe
from tillcast.llm.reports import BYTE_TOKENIZER, PIECE_TOKENIZER
from tillcast.llm.token_counts import HuggingFaceCounter, SentencePieceCounter
from tillcast.llm.vocabularies import read_vocabulary

FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\r\n",
    "\t",
    "\x0b",
    "\x1c",
    "\x85",
    "\xa0",
    " ",
    " ",
    "　",
    "▁",
    "\0",
    "the",
    "ing",
    "A",
    "s",
    "ll",
    "'",
    "'s",
    "7",
    "42",
    ".",
    "!",
    "<",
    "|",
    ">",
    "<|endoftext|>",
    "<s>",
    "é",
    "é",
    "ﬁ",
    "日本",
    "😀",
    "\U0001e4d0",
]
RNG = random.Random(1)
TEXTS = ["".join(RNG.choices(FRAGMENTS, k=RNG.randrange(30))) for _ in range(3_000)]


def test_sentencepiece_counts_match_when_split_at_every_safe_boundary():
    expected = map(
        len,
        SentencePieceProcessor(model_file=tokenizer_path(PIECE_TOKENIZER)).encode(
            TEXTS
        ),
    )
    counter = SentencePieceCounter(
        read_vocabulary(PIECE_TOKENIZER), batch_bytes=5_000, piece_chars=1
    )
    assert counter.count(pa.array(TEXTS)).to_pylist() == list(expected)
    assert (
        counter.can_cut("one two", 3)
        and counter.can_cut("日本", 1)
        and not counter.can_cut("one", 1)
    )


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, "word_bpe_49k.json"])
def test_huggingface_counts_match_when_split_at_every_safe_boundary(name):
    expected = map(
        len,
        Tokenizer.from_file(tokenizer_path(name)).encode_batch(
            TEXTS, add_special_tokens=False
        ),
    )
    counter = HuggingFaceCounter(
        read_vocabulary(name), batch_bytes=5_000, piece_chars=1
    )
    assert counter.count(pa.array(TEXTS)).to_pylist() == list(expected)
    assert counter.can_cut("one two", 3)


@pytest.mark.parametrize("frequent_words", [0, 200, 100_000])
def test_token_ids_are_independent_of_broadcast_word_count(spark, frequent_words):
    texts = [*TEXTS, " ".join(f"w{i}" for i in range(20_000))]
    encoded_df = bpe.encode(
        documents(spark, list(enumerate(texts))), BYTE_TOKENIZER, frequent_words
    )
    actual = (
        encoded_df.withColumn("decoded", bpe.decode("token_ids", BYTE_TOKENIZER))
        .toArrow()
        .sort_by("doc_id")
    )
    expected = Tokenizer.from_file(tokenizer_path(BYTE_TOKENIZER)).encode_batch(
        texts, add_special_tokens=False
    )
    assert actual["token_ids"].to_pylist() == [encoding.ids for encoding in expected]
    assert actual["decoded"].to_pylist() == texts


def test_decode_matches_huggingface_for_arbitrary_ids(spark):
    tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_TOKENIZER))
    rng = random.Random(2)
    id_sequences = [
        list(range(50_260)),
        *[rng.choices(range(94, 256), k=6) for _ in range(500)],
    ]
    ids_df = spark.createDataFrame(
        pa.table({"ids": [*id_sequences, None, [None, -1, 64]]})
    )
    expected = [
        tokenizer.decode(ids, skip_special_tokens=False) for ids in id_sequences
    ]
    assert [
        text for (text,) in ids_df.select(bpe.decode("ids", BYTE_TOKENIZER)).collect()
    ] == [*expected, "", "a"]


def test_rejects_unsupported_and_missing_tokenizers(spark):
    with pytest.raises(InputError, match="byte-level"):
        bpe.encode(documents(spark, []), "word_bpe_49k.json")
    with pytest.raises(MissingDataError, match="absent.json"):
        read_vocabulary("absent.json")
