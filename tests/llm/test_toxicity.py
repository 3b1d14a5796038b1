"""Tests for toxicity scoring and lexicon learning. All insults are synthetic test data."""

import math

import pytest
from pyspark.sql import functions as F

from deskwatch.llm.queries import toxicity_scores
from deskwatch.llm.tables import read_corpus_table
from deskwatch.llm.toxicity import (
    DEFAULT_LEXICON,
    Lexicon,
    learn_lexicon,
    score_toxicity,
)
from tests.llm.corpora import make_documents_df, random_text
from tests.support.compare import collect_column, values

LEXICON = Lexicon(
    {"idiot": 6.0, "loser": 6.0, "trash": 3.0, "stupid*": 4.0, "get lost": 2.0}
)


def test_matches_obfuscated_terms_and_skips_allowlisted_phrases(spark):
    cases = {
        "You IDIOT!!": ["idiot"],
        "1d10t, l0$3r": ["idiot", "loser"],
        "іdіоt in Cyrillic, ｌｏｓｅｒ in wide letters": ["idiot", "loser"],
        "id​iot 1oser tr@sh$$$": ["idiot", "loser", "trash"],
        "such stupidity. Get\n\n lost": ["get lost", "stupid*"],
        "idiotic closer get lostness": [],
        "Take out the trash, and the TRASH  can": [],
        "this trash can is trash": ["trash"],
        "10532": [],
    }
    scores_df = score_toxicity(
        make_documents_df(spark, list(enumerate(cases))), LEXICON
    )
    assert values(scores_df, "doc_id", "terms") == list(enumerate(cases.values()))


def test_weights_are_normalised_by_length_and_every_row_is_scored(spark):
    long_text = "word " * 29_899 + "idiot"
    rows = [
        (None, "idiot"),
        (1, "idiot trash idiot"),
        (2, long_text),
        (3, None),
        (4, ""),
        (4, ""),
    ]
    log_odds = [-4 + 600 / 101, -4 + 1500 / 103, -4 + 600 / 30_000, -4, -4, -4]
    scores = values(
        score_toxicity(make_documents_df(spark, rows), LEXICON), "doc_id", "score"
    )
    assert [math.log(score / (1 - score)) for _, score in scores] == pytest.approx(
        log_odds
    )


def test_learn_lexicon_finds_injected_stem(spark):
    rows = [
        (n, random_text(n, 40) + f" grumf{chr(97 + n % 26)}" * (n % 5 == 0))
        for n in range(300)
    ]
    label_rows = [(n, int(n % 5 == 0)) for n in range(300)] + [
        (None, 1),
        (1, None),
        (0, 1),
        (999, 1),
    ]
    labels_df = spark.createDataFrame(label_rows, "doc_id bigint, toxic int")
    train_df = make_documents_df(spark, [*rows, rows[0], (None, None)])
    lexicon = learn_lexicon(train_df, labels_df)
    assert [term for term in lexicon.weights if term.endswith("*")] == ["grumf*"]
    test_df = make_documents_df(
        spark, [(1, random_text(1000, 40)), (2, f"{random_text(1001, 40)} 9RUMFING")]
    )
    assert collect_column(
        score_toxicity(test_df, lexicon).filter("score >= 0.7"), "doc_id"
    ) == [2]
    assert (
        learn_lexicon(train_df, labels_df.filter("toxic = 0"), known_terms=()).weights
        == {}
    )


def test_falls_back_to_default_lexicon_without_labels(spark):
    texts = [
        "You idiots are pathetic losers, all scum",
        "a knee jerk garbage collector",
        None,
    ]
    documents_df = make_documents_df(spark, list(enumerate(texts)))
    lexicon = learn_lexicon(
        documents_df, spark.createDataFrame([], "doc_id bigint, toxic int")
    )
    assert lexicon == DEFAULT_LEXICON
    assert collect_column(
        score_toxicity(documents_df).filter("score >= 0.7"), "doc_id"
    ) == [0]


def test_few_labels_generalise_to_known_terms_not_used_in_clean_documents(spark):
    suffixes = ["grumf", "blarg", "snork", "wump", *["gizmo"] * 20, *[""] * 20]
    rows = [(n, f"{random_text(n, 40)} {suffix}") for n, suffix in enumerate(suffixes)]
    labels_df = spark.createDataFrame(
        [(n, int(n < 4)) for n, _ in rows], "doc_id bigint, toxic int"
    )
    known_terms = ["grumf", "blarg", "snork", "wump", "gizmo", "unseen"]
    lexicon = learn_lexicon(
        make_documents_df(spark, rows), labels_df, max_terms=0, known_terms=known_terms
    )
    test_df = make_documents_df(
        spark,
        [(1, f"{random_text(100, 40)} gizmo"), (2, f"{random_text(101, 40)} unseen")],
    )
    assert collect_column(
        score_toxicity(test_df, lexicon).filter("score >= 0.7"), "doc_id"
    ) == [2]


def test_precision_and_recall_on_held_out_documents(spark, given_tables):
    data_dir = str(given_tables / "sf0.1")
    held_out_df = toxicity_scores(spark, data_dir).filter("held_out")
    labelled_df = held_out_df.join(
        read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    true_positives = F.sum(F.col("predicted") * F.col("toxic"))
    precision, recall = labelled_df.agg(
        true_positives / F.sum("predicted"), true_positives / F.sum("toxic")
    ).first()
    assert precision > 0.95
    assert recall > 0.9
