"""Tests for BPE tokenization and sequence packing, using the tokenizers library as the reference."""

from __future__ import annotations

import re
from collections import defaultdict
from hashlib import sha256
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clicksieve.llm import bpe, packing, queries
from clicksieve.llm.packing import Piece, SumOfSquaresPacker
from clicksieve.llm.word_bpe import SIMPLE_WORD_PATTERN, Encoder
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, make_texts_df, evaluate_column

BYTE_FILE, WORD_FILE = map(
    queries.tokenizer_file, ("byte_bpe_50k.json", "word_bpe_49k.json")
)
BYTE_TOKENIZER, WORD_TOKENIZER = map(Tokenizer.from_file, (BYTE_FILE, WORD_FILE))
VOCABULARY = bpe.Vocabulary.load(BYTE_FILE)
ENCODERS = [(WORD_TOKENIZER, Encoder(WORD_FILE)), (BYTE_TOKENIZER, Encoder(BYTE_FILE))]

FRAGMENTS = [
    *" \n\t\xa0 \x85\x1c'=.0aeéßΣ\u0301<",
    "  ",
    "'s",
    "'ll",
    "the",
    "ing",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.sampled_from(FRAGMENTS) | st.characters(exclude_categories=["Cs"])
).map("".join)


def encode_texts(tokenizer: Tokenizer, texts) -> list[list[int]]:
    encodings = tokenizer.encode_batch_fast(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def load_sample_texts(sample_dir: str) -> dict[int, str]:
    return dict(
        zip(
            *pq.read_table(
                f"{sample_dir}/documents.parquet", columns=["doc_id", "text"]
            )
            .to_pydict()
            .values()
        )
    )


@settings(deadline=None, max_examples=300, derandomize=True)
@given(st.lists(TEXTS, min_size=1, max_size=5))
def test_token_ids_match_reference_for_arbitrary_texts(texts):
    ids = VOCABULARY.encode(pa.array(["sliced off", *texts])[1:])
    assert ids.to_pylist() == encode_texts(BYTE_TOKENIZER, texts)
    assert VOCABULARY.decode(ids).to_pylist() == texts
    for tokenizer, encoder in ENCODERS:
        assert encoder.encode(
            pa.array(["sliced off", *texts])[1:]
        ).to_pylist() == encode_texts(tokenizer, texts)


def test_token_ids_match_reference_for_simple_word_characters():
    characters = filter(re.compile(SIMPLE_WORD_PATTERN).match, map(chr, range(0x10000)))
    texts = [
        f"{character} a{character}{character}'s.{character}1"
        for character in characters
    ]
    assert Encoder(WORD_FILE).encode(pa.array(texts)).to_pylist() == encode_texts(
        WORD_TOKENIZER, texts
    )


def test_word_boundaries_match_reference_across_unicode_versions():
    code_points = [*range(0xD800), *range(0xE000, 0x10000), *range(0x10000, 0x34000, 7)]
    texts = [
        f"{character}'s .{character}'d {character} a"
        for character in map(chr, code_points)
    ]
    assert VOCABULARY.encode(pa.array(texts)).to_pylist() == encode_texts(
        BYTE_TOKENIZER, texts
    )


def test_edge_case_texts_round_trip(spark):
    assert evaluate_column(
        spark, EDGE_CASE_TEXTS, bpe.encode("text", VOCABULARY)
    ) == encode_texts(BYTE_TOKENIZER, EDGE_CASE_TEXTS)
    decoded = evaluate_column(
        spark,
        EDGE_CASE_TEXTS * 2,
        bpe.decode(bpe.encode("text", VOCABULARY), VOCABULARY),
    )
    assert decoded == [text or "" for text in EDGE_CASE_TEXTS * 2]


def test_decode_handles_invalid_token_sequences(spark):
    malformed_ids = [
        [Random(seed).randrange(90, 260) for seed in range(start, start + 9)]
        for start in range(0, 900, 9)
    ]
    id_lists = [None, [64, None, -1, 99_999, 50256], *malformed_ids]
    df = spark.createDataFrame(list(enumerate(id_lists)), "n int, ids array<int>")
    decoded = [
        text
        for _, text in sorted(df.select("n", bpe.decode("ids", VOCABULARY)).collect())
    ]
    assert decoded == ["", "a<|endoftext|>", *map(BYTE_TOKENIZER.decode, malformed_ids)]


def test_vocabulary_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary.load(WORD_FILE)


def test_bpe_round_trip_digests_match_reference(spark, sample_dir):
    texts = load_sample_texts(sample_dir)
    expected = [
        (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids)).encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for (doc_id, text), ids in zip(
            texts.items(), encode_texts(BYTE_TOKENIZER, texts.values())
        )
    ]
    assert sorted(queries.bpe_round_trip(spark, sample_dir).collect()) == sorted(
        expected
    )


def test_each_placement_minimizes_sum_of_squares():
    rng, packer = Random(0), SumOfSquaresPacker(20)

    def compute_placement_cost(level: int, size: int) -> int:
        counts = packer.level_counts.copy()
        counts[level] -= 1
        counts[level + size] += 1
        return (counts[1:20] ** 2).sum()

    for size in (rng.randint(1, 20) for _ in range(2000)):
        levels = [
            level
            for level in range(21 - size)
            if level == 0 or packer.level_counts[level]
        ]
        min_cost = min(compute_placement_cost(level, size) for level in levels)
        packer.place(Piece(0, 0, size, np.zeros(size)))
        assert (packer.level_counts**2).sum() == min_cost
        assert packer.n_open == packer.level_counts.sum()


@pytest.mark.parametrize("fill_gaps", [True, False])
def test_sequences_contain_every_token_exactly_once(spark, monkeypatch, fill_gaps):
    monkeypatch.setattr(packing, "MAX_OPEN_WINDOWS", 20)
    rng = Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(rng, n_words=rng.randint(1, 70)) for _ in range(400)),
    ]
    docs = make_texts_df(spark, texts).selectExpr("*", "0 as sequence_id", "0 as id")
    tokens_by_doc = defaultdict(dict)
    sequences = packing.pack(
        docs, WORD_FILE, max_tokens=100, pad_id=7, fill_gaps=fill_gaps
    ).collect()
    for _, n_tokens, token_bytes, pieces in sequences:
        tokens = np.frombuffer(token_bytes, "<u4").tolist()
        offset = 0
        assert tokens[n_tokens:] == (
            [] if n_tokens.bit_count() == 1 else [7] * (100 - n_tokens)
        )
        for piece in pieces:
            assert piece.offset == offset and (fill_gaps or piece.start % 100 == 0)
            offset += piece.length
            tokens_by_doc[piece.doc_id][piece.start] = tokens[piece.offset : offset]
        assert offset == n_tokens
    expected = [[*ids, 1] for ids in encode_texts(WORD_TOKENIZER, texts)]
    assert [
        [token for _, ids in sorted(tokens_by_doc[n].items()) for token in ids]
        for n in range(len(texts))
    ] == expected
    assert sum(row.n_tokens for row in sequences) == sum(map(len, expected))
    assert len({row.sequence_id for row in sequences}) == len(sequences)


def test_duplicate_rows_and_null_ids_are_packed(spark):
    docs = spark.createDataFrame(
        [(1, "a"), (1, "a"), (None, None)], "doc_id bigint, text string"
    ).coalesce(1)
    pieces = packing.explode_pieces(packing.pack(docs, WORD_FILE)).select(
        "doc_id", "length", "offset"
    )
    assert pieces.collect() == [(1, 2, 0), (1, 2, 2), (None, 1, 4)]


def test_packing_is_independent_of_shuffle_row_order(spark):
    rng = Random(1)
    rows = [
        (n // 2 or None, prose(rng, n_words=rng.randint(1, 40))) for n in range(200)
    ]
    original_df, reordered_df = (
        packing.pack(
            spark.createDataFrame(input_rows, "doc_id bigint, text string").repartition(
                1
            ),
            WORD_FILE,
            100,
        )
        for input_rows in (rows, rng.sample(rows, len(rows)))
    )
    assert original_df.collect() == reordered_df.collect()


def test_sample_corpus_is_packed_with_little_padding(spark, sample_dir):
    texts = load_sample_texts(sample_dir)
    ids = {
        doc_id: np.array([*ids, 1], "<u4")
        for doc_id, ids in zip(texts, encode_texts(WORD_TOKENIZER, texts.values()))
    }
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    for piece in pieces:
        assert piece.doc_tokens == len(ids[piece.doc_id])
        assert piece.ids_crc32 == crc32(
            ids[piece.doc_id][piece.start :][: piece.length]
        )
    n_tokens = sum(piece.length for piece in pieces)
    assert (
        n_tokens
        == sum(map(len, ids.values()))
        > 0.99 * 2048 * len({piece.sequence_id for piece in pieces})
    )
