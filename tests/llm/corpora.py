"""Small synthetic corpora for tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskwatch.llm.tables import CORPUS_TABLES

# Column names the operators use internally, added to test inputs to expose name collisions.
CONFLICTING_COLUMN_NAMES = (
    "key size count row original digest group version copies host id score a b".split()
)

_SYLLABLES = "ka lo mi nu re sa ti vo ze bé gü ño da fi".split()


def random_words(seed: int, num_words: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 5))) for _ in range(num_words)
    ]


def random_text(seed: int, num_words: int) -> str:
    return " ".join(random_words(seed, num_words))


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a documents DataFrame with extra columns named after ``CONFLICTING_COLUMN_NAMES``.

    Each row holds ``doc_id``, ``text`` and optionally ``lang`` and ``source``.
    """
    padded_rows = [(*row, None, None, None)[:5] for row in rows]
    docs_df = spark.createDataFrame(padded_rows, CORPUS_TABLES["documents"]).coalesce(3)
    return docs_df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    )


def texts_by_id(rows: list[tuple]) -> dict[int, bytes]:
    """Deduplicate ``rows`` by non-null ID, keeping the lexicographically greatest text as UTF-8 bytes."""
    texts = {}
    for doc_id, text, *_ in rows:
        if doc_id is not None:
            texts[doc_id] = max(texts.get(doc_id, b""), (text or "").encode())
    return texts


def edge_case_rows() -> list[tuple]:
    """Return rows with exact and near duplicates, shared passages, nulls, duplicate IDs, and empty and very long texts."""
    base_text = random_text(1, 300)
    passage = random_text(2, 90)
    long_text = random_text(3, 30_000)
    texts = [
        None,
        None,
        "",
        " \t\n",
        "one",
        "one",
        "ONE",
        "two words",
        "É é",
        "é é",
        base_text,
        base_text,
        base_text.upper(),
        base_text.replace(" ", "\t \r\n\x0b\x0c"),
        base_text.replace(" ", " "),
        *(replace_random_words(base_text, seed, 1 + seed % 9) for seed in range(18)),
        *(
            f"{random_text(seed, seed % 40)} {passage} {random_text(-seed, 20)}"
            for seed in range(100, 140)
        ),
        " ".join(random_words(4, 12)),
        " ".join(random_words(4, 13)),
        " ".join(random_words(4, 14)),
        f"{random_text(5, 80)} {random_text(6, 9)} {random_text(5, 80)}",
        "la " * 500,
        "la " * 20,
        "x" * 900,
        "nul\0inside " + random_text(7, 70),
        "😀 " + random_text(7, 70),
        long_text,
        replace_random_words(long_text, 1, 40),
    ]
    rows = list(zip(random.Random(0).sample(range(-20, 500), len(texts)), texts))
    return [
        *rows,
        rows[12],
        rows[40],
        (None, base_text),
        (2**62, passage),
        (777, "a"),
        (777, base_text),
    ]
