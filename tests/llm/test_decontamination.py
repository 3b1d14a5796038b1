import numpy as np
import pytest

from deskwatch.llm.decontamination import (
    HammingIndex,
    decontaminate,
    find_leaks,
    flag_contaminated,
    weighted_similarity,
    window_fingerprints,
)
from tests.llm.corpora import (
    make_documents_df,
    replace_random_words,
    random_text,
    random_words,
)
from tests.support.compare import values

BENCHMARK_ITEMS = {
    item_id: random_text(500 + item_id, num_words)
    for item_id, num_words in enumerate([14, 23, 40, 59, 300])
}


def make_benchmark_df(spark, rows):
    return spark.createDataFrame(list(rows), "item_id bigint, text string")


def brute_force_leaks(rows: list[tuple], threshold: float) -> list[tuple]:
    leaks = []
    for doc_id, text in rows:
        doc_words = text.encode().split()
        for item_id, item in BENCHMARK_ITEMS.items():
            item_words = item.encode().split()
            starts = range(1 - len(item_words), len(doc_words))
            windows = (
                doc_words[max(start, 0) : start + len(item_words)] for start in starts
            )
            candidates = (
                w
                for w in windows
                if len(set(w) & set(item_words)) > len(set(item_words)) / 2
            )
            if any(
                weighted_similarity(window, item_words, 5) >= threshold
                for window in candidates
            ):
                leaks.append((doc_id, item_id))
    return leaks


@pytest.mark.parametrize("block_bytes", [4 << 20, 1_000])
def test_matches_brute_force_over_all_windows(spark, block_bytes):
    injected_texts = [
        *BENCHMARK_ITEMS.values(),
        *(item.split(maxsplit=1)[1] for item in BENCHMARK_ITEMS.values()),
        *(replace_random_words(item, 3, 1) for item in BENCHMARK_ITEMS.values()),
        *(" ".join(sorted(item.split())) for item in BENCHMARK_ITEMS.values()),
        *(item[: len(item) // 2] for item in BENCHMARK_ITEMS.values()),
        f"{BENCHMARK_ITEMS[0]} {BENCHMARK_ITEMS[2]} {BENCHMARK_ITEMS[0]}",
    ]
    texts = [
        f"{random_text(n, n % 3 * 20)} {text} {random_text(-n, n % 2 * 30)}"
        for n, text in enumerate(injected_texts)
    ]
    rows = list(enumerate(texts + [random_text(n, 200) for n in range(10)]))
    benchmark_df = make_benchmark_df(spark, BENCHMARK_ITEMS.items())
    leaks_df = find_leaks(
        make_documents_df(spark, rows), benchmark_df, block_bytes=block_bytes
    )
    assert values(leaks_df, "doc_id", "item_id") == brute_force_leaks(rows, 0.8)


def test_detects_obfuscated_leaks_and_handles_edge_cases(spark):
    item = "Wie groß ist die Straße, über die wir heute gehen wollen?"
    halves = BENCHMARK_ITEMS[1].split()[:12], BENCHMARK_ITEMS[1].split()[12:]
    rows = [
        (1, f"{random_text(1, 20_000)} {item.upper()}"),
        (2, item.replace(" ", " | ").replace("heute", "ｈｅｕ​ｔｅ")),
        (3, " ".join(random_words(3, 30) + halves[0])),
        (4, " ".join(halves[1] + random_words(4, 30))),
        (5, None),
        (6, ""),
        (7, "so, Quite Short!"),
        (7, "so, Quite Short!"),
        (None, item),
    ]
    items = [
        (1, item),
        (1, item),
        (2, BENCHMARK_ITEMS[1]),
        (3, None),
        (4, " ?"),
        (None, "quite short"),
    ]
    docs_df = make_documents_df(spark, rows)
    items = make_benchmark_df(spark, items)
    assert values(flag_contaminated(docs_df, items)) == [
        (1, True, 1.0, [(1, 20_000, 1.0)]),
        (2, True, 1.0, [(1, 0, 1.0)]),
        *((doc_id, False, 0.0, []) for doc_id in (3, 4, 5, 6)),
        (7, True, 1.0, [(None, 1, 1.0)]),
    ]
    assert values(decontaminate(docs_df, items)) == values(
        docs_df.filter("doc_id BETWEEN 3 AND 6")
    )
    assert find_leaks(docs_df, make_benchmark_df(spark, [])).isEmpty()


def test_shingle_weight_is_byte_length_times_frequency():
    assert weighted_similarity([b"aa", b"aa", b"b"], [b"aa", b"cccc"], 1) == 2 / 9


@pytest.mark.parametrize("radius", [0, 3, 7, 9])
def test_hamming_index_finds_all_matches_within_radius(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 200, np.uint64)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.permutation(64)[: n % 12]) for n in range(4000)
    ]
    probes = np.tile(fingerprints, 20) ^ np.array(flip_masks, np.uint64)
    within_radius = np.bitwise_count(probes[:, None] ^ fingerprints) <= radius
    matches = HammingIndex(fingerprints, radius).search(probes)
    assert set(zip(*matches)) == set(zip(*within_radius.nonzero()))


@pytest.mark.parametrize("size", [1, 63, 64, 200])
def test_rolling_fingerprints_match_naive_simhash(size):
    rng = np.random.default_rng(size)
    hashes = rng.integers(0, 2**64, 900, np.uint64)
    lengths = rng.integers(1, 9, 900)
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).astype(int)
    votes = (2 * bits - 1) * np.minimum(lengths, 4)[:, None]
    expected_bits = [
        votes[start : start + size].sum(axis=0) > 0 for start in range(901 - size)
    ]
    (fingerprints,) = window_fingerprints(hashes, lengths, [size])
    assert fingerprints.tobytes() == np.packbits(expected_bits).tobytes()
