"""Corpus table schemas. Each table is stored as a Parquet file or directory ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

CORPUS_TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>",
}


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table's declared columns, keeping the data types stored in the Parquet files."""
    column_names = [column.split()[0] for column in CORPUS_TABLES[table].split(", ")]
    return spark.read.parquet(f"{data_dir}/{table}.parquet").select(column_names)
