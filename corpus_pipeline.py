"""Five-stage pipeline that turns raw documents into token files for training.

Each stage consumes the previous stage's output. All but the last return rows of ``documents``, and
source mixing repeats some of them. Every stage drops rows with a null id; see each operator's
docstring for how it handles other malformed rows.
"""

from pyspark.sql import DataFrame, SparkSession

from deskwatch.llm.decontamination import decontaminate
from deskwatch.llm.jaccard_join import drop_near_duplicates
from deskwatch.llm.language_id import filter_by_language, train_language_model
from deskwatch.llm.mixing import apply_mix, plan_mix, round_robin_weights
from deskwatch.llm.queries import SOURCE_WEIGHTS, load_word_encoder
from deskwatch.llm.tables import read_corpus_table
from deskwatch.llm.token_files import (
    read_token_files,
    token_checksums,
    write_token_files,
)
from deskwatch.sources.files import Location
from deskwatch.sources.scratch import materialize, create_scratch_folder, scratch_scope


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the corpus languages or contain no letters."""
    return filter_by_language(docs, train_language_model(docs), host="source")


def keep_one_of_each_family(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (5-word shingles, Jaccard 0.8)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so word counts per source follow the round-robin weights 5, 2, 1."""
    return apply_mix(
        docs, plan_mix(docs, round_robin_weights(SOURCE_WEIGHTS), max_epochs=3)
    )


def write_token_ids(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the token files, by default to scratch space, and return per-document checksums."""
    folder = (
        Location(spark, output)
        if output
        else create_scratch_folder(spark, "corpus") / "tokens"
    )
    write_token_files(docs, folder, load_word_encoder())
    return token_checksums(read_token_files(folder))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_family),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` in ``sf_dir`` and write the token files to ``output``.

    Each stage's result is materialized as Parquet in the shared scratch folder and read by the
    next. A stage's intermediate data and materialized input are deleted as soon as it finishes.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_folder = None
    *selection_stages, (_, write_stage) = STAGES
    for name, stage in selection_stages:
        folder = create_scratch_folder(spark, name)
        with scratch_scope():
            docs = materialize(stage(spark, docs, sf_dir), folder)
        if previous_folder:
            previous_folder.discard()
        previous_folder = folder
    return write_stage(spark, docs, sf_dir, output)
