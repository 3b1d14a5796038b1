import heapq
import os
import zlib
from itertools import product
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from deskwatch.llm.huffman import HuffmanCode, code_lengths
from deskwatch.llm.queries import load_word_encoder
from deskwatch.llm.token_files import (
    Frame,
    read_token_files,
    token_checksums,
    write_token_files,
)
from deskwatch.llm.tokenizing import TextEncoder
from tests.llm.corpora import edge_case_rows, make_documents_df
from tests.support.compare import values

_TEXT_FRAGMENTS = [
    *"aAsJΣİß1 \n\t.,!'<| ̸̌\x1c",
    "'s",
    "'ll",
    "<|endoftext|>",
    "ENDOFTEXT",
]


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))


@pytest.fixture(scope="module")
def encoder() -> TextEncoder:
    return load_word_encoder()


def compute_expected_rows(
    rows: list[tuple], tokenizer: Tokenizer, end_id: int
) -> list[tuple]:
    expected, offset = [], 0
    for doc_id, text in sorted(row for row in rows if row[0] is not None):
        token_ids = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            end_id,
        ]
        expected.append(
            (doc_id, offset, len(token_ids), np.array(token_ids, "<u4").tobytes())
        )
        offset += len(token_ids)
    return expected


def test_round_trip_with_multiple_part_files_frames_and_blocks(
    spark, folder, configure, tokenizer
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = [row for row in edge_case_rows() if row[0] != 777]
    write_options = {"max_code_bits": 11, "block_tokens": 16, "frame_tokens": 700}
    write_token_files(
        make_documents_df(spark, rows),
        folder / "tokens",
        load_word_encoder(),
        **write_options,
    )
    expected = compute_expected_rows(rows, tokenizer, 1)
    assert values(read_token_files(folder / "tokens")) == expected
    expected_checksums = [
        (*row[:3], zlib.crc32(row[3])) for row in expected if 100 <= row[0] <= 300
    ]
    assert (
        values(token_checksums(read_token_files(folder / "tokens", 100, 300)))
        == expected_checksums
    )

    part_files = list(Path(folder.path).glob("tokens/frames/part-*"))
    assert len(part_files) > 1
    assert sum(file.stat().st_size for file in part_files) < 2 * sum(
        row[2] for row in expected
    )
    with pytest.raises(ValueError, match="cut short"):
        list(Frame.all_in(part_files[0].read_bytes()[:-1]))


def test_round_trip_with_byte_level_tokenizer_and_32_bit_ids(spark, folder):
    path = get_tokenizer_path("byte_bpe_50k.json")
    rows = [(2, " Two  spaces\n"), (1, None)]
    write_token_files(
        make_documents_df(spark, rows),
        folder / "tokens",
        TextEncoder(path, end_id=70_000),
    )
    expected = compute_expected_rows(rows, Tokenizer.from_file(path), 70_000)
    assert values(read_token_files(folder / "tokens")) == expected


@settings(max_examples=2000, deadline=None)
@given(st.lists(st.sampled_from(_TEXT_FRAGMENTS), max_size=12).map("".join))
def test_per_word_encoding_matches_full_text_encoding(tokenizer, encoder, text):
    (packed,) = encoder.encode([text.encode()])
    expected_ids = tokenizer.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(packed, encoder.id_type).tolist() == [*expected_ids, 1]


@given(st.lists(st.integers(1, 1000), min_size=2, max_size=6))
def test_length_limited_code_is_optimal(counts):
    candidates = np.array(list(product([1, 2, 3], repeat=len(counts))))
    feasible = candidates[(0.5**candidates).sum(axis=1) <= 1]
    lengths = code_lengths(np.array(counts), 3)
    assert lengths.tolist() in feasible.tolist()
    assert lengths @ counts == (feasible @ counts).min()


def test_code_matches_huffman_cost_when_length_limit_is_not_binding():
    counts = np.random.default_rng(1).integers(1, 1000, 500)
    heap, huffman_bits = sorted(counts), 0
    while len(heap) > 1:
        merged = heapq.heappop(heap) + heapq.heappop(heap)
        heapq.heappush(heap, merged)
        huffman_bits += merged
    assert code_lengths(counts, 25) @ counts == huffman_bits


@settings(deadline=None)
@given(st.lists(st.integers(0, 30), min_size=1, max_size=200), st.integers(1, 40))
def test_blocks_decode_independently(token_ids, block_tokens):
    counts = np.array([2**token if token in token_ids else 0 for token in range(31)])
    code = HuffmanCode(code_lengths(counts, 14))
    packed, checkpoints = code.encode(np.array(token_ids), block_tokens)
    for block in range(len(checkpoints)):
        expected = token_ids[block * block_tokens :][:block_tokens]
        decoded = code.decode(packed, checkpoints[block : block + 1], block_tokens)
        assert decoded[: len(expected)].tolist() == expected
