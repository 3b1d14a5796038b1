"""Tests for language identification. All hostnames are fictitious."""

import pytest
from pyspark.sql import functions as F

from deskwatch.llm.language_id import (
    extract_declared_language,
    extract_host,
    identify_languages,
    filter_by_language,
    train_language_model,
    extract_visible_text,
)
from deskwatch.llm.tables import read_corpus_table
from tests.llm.corpora import make_documents_df
from tests.support.compare import collect_column, values

ENGLISH_TEXT = (
    "the weather was with them through the whole night and they thought of the hotel"
)
GERMAN_TEXT = (
    "das wetter blieb die ganze nacht schlecht und sie dachten nicht an das hotel da"
)
# Equally likely in both languages.
AMBIGUOUS_TEXT = "hotel"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (1, ENGLISH_TEXT, "en"),
        (2, GERMAN_TEXT, "de"),
        (3, "zzz", None),
        (4, None, "fr"),
    ]
    return train_language_model(make_documents_df(spark, rows))


def test_metadata_disambiguates_short_texts_without_overriding_long_texts(
    spark, model, whole_or_sliced
):
    cases = [
        (AMBIGUOUS_TEXT, None, "de", "de"),
        (AMBIGUOUS_TEXT, None, "en", "en"),
        (AMBIGUOUS_TEXT, "shop.example.AT.", None, "de"),
        (AMBIGUOUS_TEXT, "shop.example.co.uk", "xx", "en"),
        (AMBIGUOUS_TEXT, "de.example.com", None, "de"),
        (AMBIGUOUS_TEXT, "en.example.com", None, "en"),
        (AMBIGUOUS_TEXT, "new.german.org", None, "de"),
        (AMBIGUOUS_TEXT, "new.english.org", None, "en"),
        (AMBIGUOUS_TEXT, "unseen.test", None, "de"),
        (ENGLISH_TEXT, "de.example.com", "de", "en"),
        ("это совсем другой язык и другое письмо", "de.example.com", "de", "und"),
        ("12 + 3", "de.example.com", "de", "und"),
        (None, None, None, "und"),
    ]
    text_by_host = dict.fromkeys(
        ["de.example.com", "www.german.org", "one.test"], GERMAN_TEXT
    )
    text_by_host |= dict.fromkeys(["en.example.com", "www.english.org"], ENGLISH_TEXT)
    rows = [(n, *case[:3]) for n, case in enumerate(cases)]
    rows += [(None, text, host, None) for host, text in text_by_host.items()] * 30
    docs_df = spark.createDataFrame(
        rows, "doc_id bigint, text string, site string, said string"
    )
    predictions_df = identify_languages(
        docs_df, model, host="site", declared="said"
    ).dropna(subset="doc_id")
    expected = [(n, case[3], case[3] != "und") for n, case in enumerate(cases)]
    assert values(predictions_df, "doc_id", "language", "accepted") == expected


def test_filter_drops_rejected_documents_and_leaves_others_unchanged(spark, model):
    rows = [
        (1, ENGLISH_TEXT),
        (1, ENGLISH_TEXT),
        (2, f"{GERMAN_TEXT} " * 9_000),
        (3, None),
        (4, ""),
    ]
    docs_df = make_documents_df(spark, [*rows, (5, "qxzj " * 9), (None, ENGLISH_TEXT)])
    assert values(filter_by_language(docs_df, model)) == values(
        docs_df.filter("doc_id < 3")
    )
    unlabelled_model = train_language_model(docs_df)
    assert collect_column(filter_by_language(docs_df, unlabelled_model), "doc_id") == [
        1,
        1,
        2,
        3,
        4,
        5,
    ]


def test_extracts_host_declared_language_and_visible_text(spark):
    pages = [
        (
            "https://me@A.example.de:80/x",
            '<HTML id=x LANG="de-AT"><script>a<b</script>Tag&amp;',
        ),
        (
            "//example.org?q",
            "<meta content='fr' http-equiv=Content-Language><!-- a > b -->Jour",
        ),
        (
            "no address",
            '<html data-lang="es"><style>p{}</style>Day<script>never closed',
        ),
        (None, None),
    ]
    pages_df = spark.createDataFrame(pages, "url string, html string")
    extracted_df = pages_df.select(
        extract_host("url"),
        extract_declared_language("html"),
        F.trim(extract_visible_text("html")),
    )
    assert values(extracted_df) == [
        (None, None, None),
        ("", None, "Day"),
        ("A.example.de", "de", "Tag"),
        ("example.org", "fr", "Jour"),
    ]


def test_accuracy_on_held_out_documents(spark, given_tables):
    docs_df = read_corpus_table(spark, str(given_tables / "sf0.01"), "documents")
    model = train_language_model(docs_df.filter("doc_id % 3 != 0"))
    predictions_df = identify_languages(
        docs_df.filter("doc_id % 3 = 0"), model, ids=["lang"], host="source"
    )
    is_correct = F.col("accepted") & (F.col("language") == F.col("lang"))
    assert predictions_df.agg(F.avg(is_correct.cast("int"))).first()[0] > 0.98
