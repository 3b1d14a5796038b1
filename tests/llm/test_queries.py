from collections import Counter

import duckdb
import pytest

import corpus_pipeline
from deskwatch.llm import queries
from deskwatch.llm.tables import CORPUS_TABLES, read_corpus_table
from deskwatch.llm.token_files import read_token_files
from deskwatch.sources.scratch import materialize
from tests.llm.corpora import (
    edge_case_rows,
    make_documents_df,
    replace_random_words,
    random_text,
)
from tests.support.compare import collect_column, sort_rows, values

SQL_BY_QUERY = {
    queries.repeated_passages: queries.REPEATED_PASSAGES_SQL,
    queries.archived_pages: queries.ARCHIVED_PAGES_SQL,
    queries.similar_documents: queries.SIMILAR_DOCUMENTS_SQL,
    queries.nearest_vectors: queries.NEAREST_VECTORS_SQL,
}
QUERIES_WITHOUT_SQL = [
    queries.benchmark_contamination,
    queries.source_mix,
    queries.toxicity_scores,
    queries.identified_languages,
    queries.token_ids,
    queries.repeated_bytes,
    corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for name, schema in CORPUS_TABLES.items():
        spark.createDataFrame([], schema).coalesce(1).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, given_tables, query):
    data_dir = given_tables / "sf0.01"
    with duckdb.connect() as conn:
        for name in CORPUS_TABLES:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir / name}.parquet'")
        expected = conn.sql(SQL_BY_QUERY[query]).to_arrow_table()
    actual = query(spark, str(data_dir)).toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    sorted_rows = [
        sort_rows(row.values() for row in arrow_table.to_pylist())
        for arrow_table in (actual, expected)
    ]
    assert sorted_rows[0] == sorted_rows[1]


@pytest.mark.parametrize("query", [*SQL_BY_QUERY, *QUERIES_WITHOUT_SQL])
def test_query_returns_no_rows_for_empty_tables(spark, empty_tables, query):
    assert query(spark, empty_tables).collect() == []


def test_each_stage_processes_output_of_previous_stage(spark, folder):
    item = random_text(900, 30)
    text = random_text(901, 200)
    injected_rows = [
        (1001, text),
        (1002, replace_random_words(text, 1, 1)),
        (1003, f"{random_text(902, 50)} {item}"),
    ]
    injected_rows += [
        (1004, "1 2 3"),
        *((1010 + n, random_text(910 + n, 100)) for n in range(6)),
    ]
    rows = [(*row, "xx", None) for row in edge_case_rows()] + [
        (*row, "xx", "a") for row in injected_rows
    ]
    docs_df = make_documents_df(spark, rows)
    benchmark_df = spark.createDataFrame([(1, item)], CORPUS_TABLES["benchmark"])
    benchmark_df.write.parquet(f"{folder.path}/benchmark.parquet")

    id_counts_by_stage = []
    for name, stage in corpus_pipeline.STAGES:
        result_df = materialize(stage(spark, docs_df, folder.path))
        assert name == "token_ids" or result_df.dtypes == docs_df.dtypes
        id_counts_by_stage.append(
            Counter(
                collect_column(
                    result_df.filter("doc_id BETWEEN 1000 AND 2000"), "doc_id"
                )
            )
        )
        docs_df = result_df
    clean_ids = [1001, *range(1010, 1016)]
    expected_ids_by_stage = [
        [*clean_ids, 1002, 1003],
        [*clean_ids, 1003],
        clean_ids,
        clean_ids * 3,
        clean_ids * 3,
    ]
    assert id_counts_by_stage == list(map(Counter, expected_ids_by_stage))


def test_pipeline_writes_token_files_to_output_folder(spark, given_tables, folder):
    data_dir = str(given_tables / "sf0.001")
    result_df = corpus_pipeline.run(spark, data_dir, (folder / "tokens").path)
    token_spans = values(result_df, "doc_id", "start", "n_tokens")
    assert token_spans == values(
        read_token_files(folder / "tokens"), "doc_id", "start", "n_tokens"
    )
    input_ids = collect_column(
        read_corpus_table(spark, data_dir, "documents"), "doc_id"
    )
    assert set() < {doc_id for doc_id, *_ in token_spans} < set(input_ids)
