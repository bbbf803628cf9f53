import os
import struct
import zlib
from collections import Counter, defaultdict
from math import ceil
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from callyield.llm import packing, queries, tokens
from callyield.llm.encoder import Encoder, merge_ranks
from callyield.llm.packing import BestFitPacker, pack_documents, pack_pieces, sequences
from tests.llm.corpora import collect_row_counts, make_documents_df, make_edge_case_rows


def get_tokenizer_path(name: str = tokens.DEFAULT_TOKENIZER) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path())


@pytest.fixture(scope="module")
def encoder() -> Encoder:
    tokenizer_json = Path(get_tokenizer_path()).read_text(encoding="utf-8")
    return Encoder(tokenizer_json, merge_ranks(tokenizer_json))


def reference_chunks(tokenizer: Tokenizer, rows, capacity: int) -> list[tuple]:
    chunks = []
    for doc_id, text, *_ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for chunk_index, end in enumerate(range(len(ids), 0, -capacity)[::-1]):
            chunk = ids[max(0, end - capacity) : end]
            chunk_bytes = struct.pack(f"<{len(chunk)}I", *chunk)
            chunks.append(
                (doc_id, chunk_index, end - len(chunk), len(chunk), chunk_bytes)
            )
    return chunks


def validate_and_group_by_sequence(packed_rows, capacity: int) -> dict[int, list]:
    by_sequence = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sum(
            previous.length for previous in by_sequence[row.sequence_id]
        )
        assert row.offset + row.length <= capacity
        by_sequence[row.sequence_id].append(row)
    return by_sequence


def test_query_preserves_all_tokens_and_packs_near_optimally(
    spark, sample_dir, sample_rows, tokenizer
):
    packed_rows = queries.packed_pieces(spark, sample_dir).collect()
    expected = [
        (*fields, zlib.crc32(ids))
        for *fields, ids in reference_chunks(tokenizer, sample_rows, 1024)
    ]
    assert sorted(row[:5] for row in packed_rows) == sorted(expected)
    min_sequences = ceil(sum(row.length for row in packed_rows) / 1024)
    assert (
        len(validate_and_group_by_sequence(packed_rows, 1024)) <= 1.005 * min_sequences
    )


@pytest.mark.parametrize("name", [tokens.DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_edge_case_rows_round_trip_through_sequences(spark, name):
    packed_df = pack_documents(
        make_documents_df(spark, make_edge_case_rows()),
        512,
        2,
        get_tokenizer_path(name),
    )
    rows = packed_df.collect()
    expected = reference_chunks(
        Tokenizer.from_file(get_tokenizer_path(name)), make_edge_case_rows(), 512
    )
    assert Counter(row[:5] for row in rows) == Counter(expected)
    by_sequence = validate_and_group_by_sequence(rows, 512)
    concatenated = {
        sequence_id: b"".join(row.ids for row in chunks)
        for sequence_id, chunks in by_sequence.items()
    }
    assert {
        row.sequence_id: row.ids for row in sequences(packed_df).collect()
    } == concatenated


def test_empty_table(spark):
    assert pack_documents(make_documents_df(spark, []), 8, 2).isEmpty()


def test_packing_is_independent_of_input_partitioning(spark, monkeypatch):
    monkeypatch.setattr(packing, "DOCS_PER_LANE", 1_000)
    chunks_df = spark.range(4_000).selectExpr(
        "id doc_id", "0 piece", "1 + pmod(hash(id), 64) length"
    )
    first_df, second_df = (
        pack_pieces(chunks_df.repartition(n), 64, 4_000, open_bins=250) for n in (1, 7)
    )
    assert collect_row_counts(first_df) == collect_row_counts(second_df)
    rows = first_df.collect()
    assert collect_row_counts(first_df.filter("length < 9")) == Counter(
        row for row in rows if row.length < 9
    )
    assert (
        len(validate_and_group_by_sequence(rows, 64))
        <= 1.03 * sum(row.length for row in rows) / 64
    )


FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\u00a0",
    "\u2003",
    "\u3000",
    "\x85",
    "\x1f",
    "a",
    "the",
    "É",
]
FRAGMENTS += ["'", "'s", "7", ".", "…", "あ", "😀", "<|endoftext|>"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2)).map("".join)


@settings(deadline=None, max_examples=300)
@given(st.lists(TEXTS, min_size=1))
def test_per_word_encoding_matches_full_text_encoding(tokenizer, encoder, texts):
    assert encoder.by_word
    actual = encoder.encode(pa.array(["skipped ", *texts])[1:])
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids.tolist() for ids in actual] == expected


@given(st.lists(st.integers(1, 20)), st.integers(1, 5))
def test_packer_selects_best_fit_bin_and_evicts_fullest(lengths, max_open_bins):
    packer, free_spaces = BestFitPacker(20, max_open_bins), []
    for length in lengths:
        best_fit = min((space for space in free_spaces if space >= length), default=20)
        if best_fit < 20:
            free_spaces.remove(best_fit)
        elif len(free_spaces) == max_open_bins and length < 20:
            free_spaces.remove(min(free_spaces))
        free_spaces += [best_fit - length] * (best_fit > length)
        assert packer.place(length)[1] == 20 - best_fit
        assert packer.open == len(free_spaces) <= max_open_bins
