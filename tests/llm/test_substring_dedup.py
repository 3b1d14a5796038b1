import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from deskwatch.llm.anchors import find_anchored_runs
from deskwatch.llm.arrays import lengths_to_offsets
from deskwatch.llm.substring_dedup import find_deep_nodes, remove_repeated_passages
from deskwatch.llm.text import word_hashes
from tests.llm.corpora import edge_case_rows, make_documents_df, texts_by_id
from tests.support.compare import values

_SYMBOL_LISTS = st.lists(st.integers(0, 2), max_size=40)


def brute_force_dedup(rows: list[tuple], window: int) -> list[tuple]:
    first_doc_by_window, result = {}, []
    for doc_id, text in sorted(texts_by_id(rows).items()):
        words, removed_indices = text.split(), set()
        for start in range(len(words) - window + 1):
            if (
                first_doc_by_window.setdefault(
                    tuple(words[start : start + window]), doc_id
                )
                < doc_id
            ):
                removed_indices.update(range(start, start + window))
        deduped_text = b" ".join(
            word for index, word in enumerate(words) if index not in removed_indices
        )
        result.append((doc_id, len(words), len(removed_indices), deduped_text.decode()))
    return result


@pytest.mark.parametrize(("window", "group_size"), [(13, 100_000), (4, 8), (1, 50)])
def test_matches_brute_force(spark, configure, window, group_size):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", group_size * 5)
    rows = edge_case_rows()
    result_df = remove_repeated_passages(
        make_documents_df(spark, rows), window, group_size
    )
    assert values(
        result_df, "doc_id", "n_words", "n_removed", "text"
    ) == brute_force_dedup(rows, window)


def test_spans_are_maximal_and_windows_are_matched_against_original_text(spark):
    rows = [(1, "a b c d"), (2, "x a b c d y a b c"), (3, "d y a"), (4, "p q r p q r")]
    result_df = remove_repeated_passages(make_documents_df(spark, rows), window=3)
    assert values(result_df, "doc_id", "removed", "text") == [
        (1, [], "a b c d"),
        (2, [(1, 5), (6, 9)], "x y"),
        (3, [(0, 3)], ""),
        (4, [], "p q r p q r"),
    ]


@given(_SYMBOL_LISTS, st.integers(1, 5))
def test_deep_nodes_group_suffixes_by_common_prefix(symbols, depth):
    starts = np.arange(max(len(symbols) - depth + 1, 0))
    prefixes = [symbols[start : start + depth] for start in starts]
    suffixes, nodes = find_deep_nodes(np.array(prefixes, np.uint16).reshape(-1, depth))
    prefix_groups = {
        tuple(start for start in starts if prefixes[start] == prefix)
        for prefix in prefixes
    }
    node_groups = {tuple(sorted(suffixes[nodes == node])) for node in nodes}
    assert node_groups == {group for group in prefix_groups if len(group) > 1}


@given(
    st.lists(_SYMBOL_LISTS, min_size=1, max_size=4),
    st.integers(1, 4),
    st.integers(0, 5),
)
def test_every_window_is_in_one_run_and_equal_windows_have_equal_anchors(
    texts, anchor_width, extra_width
):
    window = anchor_width + extra_width
    symbols = np.array([s for text in texts for s in text], np.uint8)
    runs = find_anchored_runs(
        symbols, lengths_to_offsets(list(map(len, texts))), window, anchor_width
    )
    covered_windows, anchor_by_content = [], {}
    for text_index, first_start, last_start, anchor_pos, anchor in zip(*runs):
        for start in range(first_start, last_start + 1):
            covered_windows.append((text_index, start))
            content = tuple(texts[text_index][start : start + window])
            assert anchor_by_content.setdefault(
                content, (anchor_pos - start, anchor)
            ) == (anchor_pos - start, anchor)
    assert covered_windows == [
        (n, s) for n, text in enumerate(texts) for s in range(len(text) - window + 1)
    ]


@given(st.lists(st.text("ab \n\x1c\0", max_size=40), max_size=5))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    encoded = [text.encode() for text in texts]
    hashes, lengths, offsets = word_hashes(encoded)
    words = [word for text in encoded for word in text.split()]
    assert lengths.tolist() == list(map(len, words))
    assert np.diff(offsets).tolist() == [len(text.split()) for text in encoded]
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))
