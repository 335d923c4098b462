"""Tests for tokenization, Huffman coding and the files that store encoded token IDs."""

import heapq
import random
import zlib
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from skyledger.llm import queries, tokenizing
from skyledger.llm.arrays import lengths_to_offsets
from skyledger.llm.huffman import HuffmanCode, compute_code_lengths
from skyledger.llm.token_files import read_token_files, write_token_files
from tests.compare import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_mixed_documents,
    generate_text,
    create_df,
    unpack_token_ids,
    add_conflicting_columns,
)


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_word_encoding_matches_full_text_tokenization(
    tokenizer_dir, file, monkeypatch
):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_WORDS", 300)
    reference = Tokenizer.from_file(str(tokenizer_dir / file))
    reference.encode_special_tokens = True
    encoder = tokenizing.Encoder((tokenizer_dir / file).read_text("utf-8"))
    whitespace = [
        chr(code_point) for code_point in range(0x3001) if chr(code_point).isspace()
    ]
    parts = [
        *whitespace,
        *"     \n\n..,'''sdt1éà中🙂_\0",
        "the",
        "'ll",
        "<|endoftext|>",
    ]
    rng = random.Random(3)
    for _ in range(20):
        texts = [
            "".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(100)
        ] + EDGE_CASE_TEXTS
        ids, offsets = encoder.encode(pa.array(texts), end_id=7)
        expected = [
            reference.encode(text or "", add_special_tokens=False).ids + [7]
            for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected
    assert encoder.encode(pa.array([None, ""]), end_id=7)[0].tolist() == [7, 7]


def test_loose_length_limit_matches_unconstrained_huffman_cost():
    counts = np.random.default_rng(0).integers(0, 1000, 300)
    heap = sorted(counts[counts > 0].tolist())
    cost = 0
    while len(heap) > 1:
        cost += (merged := heapq.heappop(heap) + heapq.heappop(heap))
        heapq.heappush(heap, merged)
    assert compute_code_lengths(counts, 24) @ counts == cost


@pytest.mark.parametrize("max_bits", [3, 4])
def test_tight_length_limit_matches_brute_force_optimum(max_bits):
    counts = np.array([1, 1, 2, 5, 13, 34, 89])
    codes = [
        c
        for c in product(range(1, max_bits + 1), repeat=7)
        if sum(2.0**-n for n in c) <= 1
    ]
    lengths = compute_code_lengths(counts, max_bits)
    assert tuple(lengths) in codes and lengths @ counts == min(
        counts @ code for code in codes
    )
    with pytest.raises(ValueError, match="cannot code"):
        compute_code_lengths(counts, 2)


def test_codewords_are_canonical():
    code = HuffmanCode(np.array([3, 1, 0, 3, 2], np.uint8), block_tokens=2)
    encoded, _, checkpoints, _ = code.encode(np.array([1, 4, 0, 3]), np.array([0, 4]))
    assert "".join(f"{byte:08b}" for byte in encoded) == "".join(
        ["0", "10", "110", "111", "0" * 7]
    )
    assert checkpoints.tolist() == [0, 3]


def test_blocks_decode_independently_with_max_length_codewords():
    code = HuffmanCode(compute_code_lengths(2 ** np.arange(40), 24), block_tokens=16)
    offsets = lengths_to_offsets(np.array([1, 16, 17, 300, 2]))
    ids = np.random.default_rng(1).integers(0, 40, offsets[-1])
    encoded, byte_offsets, checkpoints, block_offsets = code.encode(ids, offsets)
    checkpoints += np.repeat(8 * byte_offsets[:-1], np.diff(block_offsets))
    blocks = np.split(ids, code.blocks(offsets)[0][1:])
    for checkpoint, block in zip(checkpoints, blocks, strict=True):
        assert (
            code.decode(encoded, np.array([checkpoint]), np.array([len(block)]))
            == block
        ).all()


def test_edge_case_rows_round_trip_in_order_across_shards(
    spark, vocabulary, ids_of, tmp_path
):
    rng = random.Random(4)
    rows = [
        (rng.randrange(-(2**62), 2**62), generate_text(rng, 200)) for _ in range(40)
    ]
    rows += [
        *enumerate(EDGE_CASE_TEXTS),
        (50, generate_text(rng, 40_000)),
        (None, "no id"),
        *[(60, "twice")] * 2,
    ]
    documents_df = add_conflicting_columns(
        create_df(spark, rows), "ids", "n_tokens", "range", "payload"
    )
    write_token_files(
        documents_df, str(tmp_path), vocabulary, end_id=70_000, shard_tokens=3000
    )

    rows.sort(key=lambda row: (row[0] is not None, row[0]))
    ids = [ids_of(text) + [70_000] for _, text in rows]
    stored = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    assert [row.doc_id for row in stored] == [doc_id for doc_id, _ in rows]
    assert [unpack_token_ids(row.ids) for row in stored] == ids
    assert [row.start for row in stored] == [0, *accumulate(map(len, ids[:-1]))]
    assert values(read_token_files(spark, str(tmp_path), (3, 50)), "doc_id") == [
        (3,),
        (4,),
        (50,),
    ]

    shards = sorted((tmp_path / "shards").iterdir())
    assert len(shards) > 3
    # Simulate corruption: an orphan file from a failed task attempt, then a flipped bit.
    (tmp_path / "shards" / "000000-lost.huff").write_bytes(b"SKY")
    assert read_token_files(spark, str(tmp_path)).count() == len(rows)
    content = shards[0].read_bytes()
    shards[0].write_bytes(content[:-1] + bytes([content[-1] ^ 1]))
    with pytest.raises(Exception, match="is damaged"):
        read_token_files(spark, str(tmp_path)).count()
    with pytest.raises(FileExistsError):
        write_token_files(documents_df, str(tmp_path), vocabulary, end_id=2)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_round_trips_empty_table_and_single_symbol_code(
    spark, vocabulary, tmp_path, rows
):
    write_token_files(create_df(spark, rows), str(tmp_path), vocabulary, end_id=2)
    stored = read_token_files(spark, str(tmp_path)).collect()
    assert [(row.start, unpack_token_ids(row.ids)) for row in stored] == [
        (0, [2])
    ] * len(rows)


def test_round_trip_query_reports_checksum_per_document(spark, corpus_dir, ids_of):
    ids = [ids_of(text) + [2] for _, text, *_ in generate_mixed_documents()]
    offsets = [0, *accumulate(map(len, ids))]
    assert values(queries.round_trip_token_files(spark, corpus_dir)) == [
        (n, offsets[n], len(token_ids), zlib.crc32(np.array(token_ids, "<u4")))
        for n, token_ids in enumerate(ids)
    ]
