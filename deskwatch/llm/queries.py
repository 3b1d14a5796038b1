"""Queries that apply each corpus operator to a full table, as functions of ``(spark, data_dir)``.

The SQL constants are brute-force DuckDB reference implementations of some queries, used in tests.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskwatch.llm import language_id, warc
from deskwatch.llm.decontamination import flag_contaminated
from deskwatch.llm.jaccard_join import JaccardJoin
from deskwatch.llm.mixing import plan_mix, round_robin_weights
from deskwatch.llm.substring_dedup import remove_repeated_passages
from deskwatch.llm.suffix_array_dedup import remove_repeated_bytes
from deskwatch.llm.tables import read_corpus_table
from deskwatch.llm.token_files import (
    read_token_files,
    token_checksums,
    write_token_files,
)
from deskwatch.llm.tokenizing import TextEncoder
from deskwatch.llm.toxicity import learn_lexicon, score_toxicity
from deskwatch.llm.vector_search import PivotIndex, is_valid_vector
from deskwatch.sources.scratch import create_scratch_folder

SOURCE_WEIGHTS = (5, 2, 1)

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"


def load_word_encoder(tokenizer_dir: str | None = None) -> TextEncoder:
    """Load the word-level tokenizer from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return TextEncoder(
        os.path.join(folder, "word_bpe_49k.json"), end_id=1, by_word=True
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report where it occurs."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return flag_contaminated(documents, read_corpus_table(spark, data_dir, "benchmark"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words each document contributes to a mix with round-robin weights 5, 2, 1."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return plan_mix(documents, round_robin_weights(SOURCE_WEIGHTS), max_epochs=3).drop(
        "version"
    )


REPEATED_PASSAGES_SQL = f"""
WITH texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT *, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS phrase
    FROM placed),
judged AS (
    SELECT *, len(phrase) = 13 AND doc_id > min(doc_id) OVER (PARTITION BY phrase) AS repeats
    FROM windows),
covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS gone
    FROM judged)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM (SELECT doc_id FROM documents) LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing word 13-grams that occur in an earlier document."""
    cleaned = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents"), window=13
    )
    digest = F.sha2("text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


ARCHIVED_PAGES_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
held AS (
    SELECT *, CASE WHEN strlen(payload) >= 1000
        THEN nullif(max(page_id) OVER (PARTITION BY payload), page_id) END AS refers_to
    FROM payloads)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM held
"""


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip every page through WARC archives that deduplicate large payloads."""
    folder = create_scratch_folder(spark, "crawl") / "archives"
    warc.write_archives(
        read_corpus_table(spark, data_dir, "pages"), folder, min_revisit_bytes=1000
    )
    captures = warc.assemble_captures(warc.read_records(folder, payloads=False))

    def extract_page_id(metadata_column: str) -> Column:
        return F.get(F.col(metadata_column)["fields"], 0)[warc.PAGE_ID_FIELD].cast(
            "bigint"
        )

    is_revisit = F.col("response.record_type") == "revisit"
    return warc.resolve_revisits(captures).select(
        extract_page_id("metadata").alias("page_id"),
        "original.response.payload_bytes",
        "original.response.payload_digest",
        "response.record_type",
        F.when(is_revisit, extract_page_id("original.metadata")).alias("refers_to"),
    )


SIMILAR_DOCUMENTS_SQL = f"""
WITH RECURSIVE lowered AS (
    SELECT doc_id,
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents),
texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM lowered),
sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[place : place + 2], ' ')
        FOR place IN range(1, greatest(len(words) - 1, least(len(words), 1) + 1))]) AS shingles
    FROM texts),
entries AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id, b.doc_id AS other_id
    FROM entries AS a JOIN entries AS b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))),
reached(doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reached.doc_id, links.other_id
    FROM reached JOIN links ON links.doc_id = reached.other_id)
SELECT doc_id, len(shingles) AS n_shingles, component_id
FROM sets JOIN (SELECT doc_id, min(other_id) AS component_id FROM reached GROUP BY doc_id)
    USING (doc_id)
"""


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by a Jaccard similarity of at least 0.9 on three-word shingles."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return JaccardJoin.of(documents, shingle_words=3, threshold=0.9).components()


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS cells
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.cells, v.cells)::BIGINT AS score
    FROM vectors AS q JOIN vectors AS v ON q.vec_id != v.vec_id
    WHERE q.vec_id % 20 = 0)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scored
QUALIFY rank <= 20
"""


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 inner-product neighbours of every 20th embedding, quantized to 1/64."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings").filter(
        is_valid_vector("embedding")
    )
    quantized = F.transform("embedding", lambda x: F.floor(64 * x.cast("double")))
    vectors = embeddings.withColumn("embedding", quantized)
    return PivotIndex.build(vectors).search(
        vectors.filter(F.col("vec_id") % 20 == 0), k=20
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a lexicon trained with a third of labels held out."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    scores = score_toxicity(documents, learn_lexicon(documents, labels))
    predicted = (F.col("score") >= 0.7).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def identified_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every document and page. Each row has a ``doc_id`` or ``page_id``.

    The text model is trained on the documents. Pages also use their markup and URL as signals,
    while documents use their source as the host.
    """
    documents = read_corpus_table(spark, data_dir, "documents")
    pages = read_corpus_table(spark, data_dir, "pages").select(
        "page_id",
        language_id.extract_visible_text("html").alias("text"),
        language_id.extract_host("url").alias("host"),
        language_id.extract_declared_language("html").alias("declared"),
    )
    document_rows = documents.select("doc_id", "text", F.col("source").alias("host"))
    return language_id.identify_languages(
        document_rows.unionByName(pages, allowMissingColumns=True),
        language_id.train_language_model(documents),
        ids=["doc_id", "page_id"],
        host="host",
        declared="declared",
    )


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's location in the encoded token files and its decoded ids' checksum."""
    folder = create_scratch_folder(spark, "corpus") / "tokens"
    write_token_files(
        read_corpus_table(spark, data_dir, "documents"), folder, load_word_encoder()
    )
    return token_checksums(read_token_files(folder))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing repeated substrings of at least 400 bytes."""
    cleaned = remove_repeated_bytes(
        read_corpus_table(spark, data_dir, "documents"), min_length=400
    )
    span_count = F.size("removed").cast("bigint").alias("n_spans")
    digest = F.sha2("kept", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_bytes", "n_removed", span_count, digest)
