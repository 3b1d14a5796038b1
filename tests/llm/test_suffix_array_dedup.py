from collections import Counter
from itertools import groupby, pairwise
from os.path import commonprefix

import pytest
from hypothesis import given
from hypothesis import strategies as st

from deskwatch.llm.burrows_wheeler import lcp_array, suffix_array, encode_with_sentinel
from deskwatch.llm.queries import repeated_bytes
from deskwatch.llm.suffix_array_dedup import remove_repeated_bytes
from tests.llm.corpora import (
    edge_case_rows,
    make_documents_df,
    random_text,
    texts_by_id,
)
from tests.support.compare import values


def brute_force_dedup(rows: list[tuple], min_length: int) -> list[tuple]:
    texts = texts_by_id(rows)

    def sliding_windows(text: bytes) -> list[bytes]:
        return [
            text[start : start + min_length]
            for start in range(len(text) - min_length + 1)
        ]

    window_counts = Counter(
        window for text in texts.values() for window in sliding_windows(text)
    )
    result = []
    for doc_id, text in sorted(texts.items()):
        removed_mask = bytearray(len(text))
        for start, window in enumerate(sliding_windows(text)):
            if window_counts[window] > 1:
                removed_mask[start : start + min_length] = b"\1" * min_length
        removed_runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removed_mask.__getitem__)
            if is_removed
        ]
        deduped_bytes = bytes(
            byte for byte, is_removed in zip(text, removed_mask) if not is_removed
        )
        result.append(
            (
                doc_id,
                len(text),
                sum(removed_mask),
                [(r[0], r[-1] + 1) for r in removed_runs],
                deduped_bytes,
            )
        )
    return result


@pytest.mark.parametrize(("length", "block_bytes"), [(400, 1 << 18), (150, 2_000)])
def test_matches_brute_force(spark, length, block_bytes):
    rows = [row for row in edge_case_rows() if len(row[1] or "") < block_bytes * 2]
    result_df = remove_repeated_bytes(
        make_documents_df(spark, rows), length, block_bytes
    )
    assert values(result_df) == brute_force_dedup(rows, length)


def test_salting_does_not_change_spans(spark, sliced):
    rows = [
        (n, f"{random_text(min(n, 12), 9)} {random_text(99, 90)}") for n in range(24)
    ]
    assert values(
        remove_repeated_bytes(make_documents_df(spark, rows), 150)
    ) == brute_force_dedup(rows, 150)


def test_matches_can_overlap_but_do_not_cross_document_boundaries(spark):
    rows = list(
        enumerate(["aaaaa", "bbbb", "-cd", "ef-", "cdef", "xyzé", "xyzè"], start=1)
    )
    result_df = remove_repeated_bytes(
        make_documents_df(spark, rows), min_length=4, block_bytes=8
    )
    expected_bytes = [b"", b"bbbb", b"-cd", b"ef-", b"cdef", b"\xa9", b"\xa8"]
    assert values(result_df, "doc_id", "kept") == list(
        enumerate(expected_bytes, start=1)
    )


def test_query_measures_duplicate_length_in_bytes_not_words(spark, folder):
    # Both synthetic passages have 80 words. The first is 399 bytes; the second is 400 with its trailing period.
    short_passage, long_passage = (
        " ".join(f"{letter}{n:03}" for n in range(80)) for letter in "ab"
    )
    rows = list(
        enumerate(
            [
                f"({short_passage})",
                f"[{short_passage}]",
                f"({long_passage}.)",
                f"[{long_passage}.]",
            ],
            start=1,
        )
    )
    make_documents_df(spark, rows).write.parquet(f"{folder.path}/documents.parquet")
    actual = values(
        repeated_bytes(spark, folder.path), "doc_id", "n_bytes", "n_removed"
    )
    assert actual == [(1, 401, 0), (2, 401, 0), (3, 402, 400), (4, 402, 400)]


@given(
    st.lists(st.sampled_from([0, 1, 255]), max_size=60).map(bytes), st.integers(1, 12)
)
def test_lcp_array_from_bwt_matches_brute_force(block, max_lcp):
    symbols = encode_with_sentinel(block)
    suffix_starts = suffix_array(symbols)
    suffixes = [block[start:] for start in suffix_starts]
    assert suffixes == sorted(block[start:] for start in range(len(block) + 1))
    expected = [min(len(commonprefix(pair)), max_lcp) for pair in pairwise(suffixes)]
    assert lcp_array(symbols[suffix_starts - 1], max_lcp).tolist() == [0, *expected]
