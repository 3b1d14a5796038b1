"""Language identification by Bayesian fusion of text, HTML markup and URL signals.

A character trigram model gives the text a likelihood per language. A declared language and a
country-code top-level domain (TLD) each multiply the odds of the language they indicate. The prior
is the language distribution of the host's other rows, smoothed towards that of its domain, then its
TLD, then the training data. Long texts are therefore classified by content, even if the declared
language is wrong, while short texts are classified by context.

An extra class, ``UNDETERMINED``, has a uniform trigram distribution and is predicted when no
language fits.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskwatch.llm.tasks import Columns, map_batches, broadcast_value
from deskwatch.llm.text import TextNormalizer, code_points, is_letter, to_utf8_bytes
from deskwatch.operators.salting import salted_join
from deskwatch.sources.scratch import materialize

UNDETERMINED = "und"
# Limits the broadcast model to 64 MB.
MAX_LANGUAGES = 255

# Maps each language to the TLDs of countries where it is the main written language.
_TLDS_BY_LANGUAGE = {
    "ar": "ae eg sa",
    "cs": "cz",
    "da": "dk",
    "de": "at de",
    "el": "gr",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe",
    "fi": "fi",
    "fr": "fr",
    "hu": "hu",
    "it": "it",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ro": "ro",
    "ru": "ru",
    "sv": "se",
    "tr": "tr",
    "uk": "ua",
    "vi": "vn",
    "zh": "cn tw",
}
_LANGUAGE_BY_TLD = {
    tld: language
    for language, tlds in _TLDS_BY_LANGUAGE.items()
    for tld in tlds.split()
}
_DECLARED_ODDS = 20
_TLD_ODDS = 5
# Number of rows at which a host's own votes carry as much weight as its parent level.
_SMOOTHING_ROWS = 10
_HOST_LEVELS = ["suffix", "domain", "host"]

_BUCKET_BITS = 16
_UNSEEN_SHARE = 0.02
# Each character appears in three trigrams, so their likelihoods count it three times.
_OVERLAP = 3
_BATCH_BYTES = 1 << 19

_MARKUP_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)|<(script|style)\b.*?(?:</\1\s*>|\z)|<[^<>]*+>|&#?\w{1,8};"
)
_LANG_DECLARATION_PATTERNS = [
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
]
_HOST_PATTERN = r"^(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"
_DOMAIN_PATTERN = r"(?:^|\.)([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+))$"


@dataclass(frozen=True)
class LanguageModel:
    """Per-class priors and trigram log likelihoods. The last class is ``UNDETERMINED``."""

    languages: list[str]
    prior: np.ndarray
    likelihoods: np.ndarray
    folding: TextNormalizer


def extract_visible_text(html: Column | str) -> Column:
    """Strip tags, comments, scripts, styles and character references from HTML."""
    return F.regexp_replace(html, _MARKUP_PATTERN, " ")


def extract_declared_language(html: Column | str) -> Column:
    """Return the language code declared in the HTML, without its region, or null if absent."""
    matches = (
        F.nullif(F.regexp_extract(html, pattern, 1), F.lit(""))
        for pattern in _LANG_DECLARATION_PATTERNS
    )
    return F.lower(F.coalesce(*matches))


def extract_host(url: Column | str) -> Column:
    return F.regexp_extract(url, _HOST_PATTERN, 1)


def train_language_model(documents: DataFrame) -> LanguageModel:
    """Train a model on the full ``text`` of each row with a ``lang`` label.

    Trigrams are hashed into a fixed number of buckets and counted per language.

    Raises:
        ValueError: if there are more than ``MAX_LANGUAGES`` labels.
    """
    normalizer = _folding()
    count_batch = partial(
        _count_trigrams, folding=broadcast_value(documents.sparkSession, normalizer)
    )
    labelled = documents.filter(F.col("lang") != UNDETERMINED)
    labelled = labelled.select("lang", to_utf8_bytes("text").alias("text"))
    counts = map_batches(
        labelled, count_batch, "lang string, bucket int, count bigint", 4 * _BATCH_BYTES
    )
    counts = materialize(
        counts.groupBy("lang", "bucket").agg(F.sum("count").alias("count"))
    )
    languages = sorted(
        name for (name,) in counts.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages are labelled")

    class_index = F.array_position(F.lit([*languages, UNDETERMINED]), F.col("lang")) - 1
    rows, buckets, bucket_counts = (
        c.to_numpy() for c in counts.select(class_index, "bucket", "count").toArrow()
    )
    count_matrix = np.zeros((len(languages) + 1, 1 << _BUCKET_BITS))
    count_matrix[rows, buckets] = bucket_counts
    # The square root flattens the prior so that low-resource languages can still be predicted.
    prior = np.sqrt(count_matrix.sum(axis=1))
    prior[-1] = prior.sum() * _UNSEEN_SHARE or 1
    count_matrix[-1] = 1
    frequencies = count_matrix / count_matrix.sum(axis=1, keepdims=True)
    log_likelihoods = np.log(
        (1 - _UNSEEN_SHARE) * frequencies + _UNSEEN_SHARE / count_matrix.shape[1]
    )
    return LanguageModel(
        [*languages, UNDETERMINED],
        prior / prior.sum(),
        log_likelihoods.astype(np.float32),
        normalizer,
    )


def identify_languages(
    df: DataFrame,
    model: LanguageModel,
    ids: Sequence[str] = ("doc_id",),
    text: Column | str = "text",
    host: Column | str | None = None,
    declared: Column | str | None = None,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Return each row's ``ids``, most probable ``language``, ``confidence`` and ``accepted`` flag.

    A row is accepted if its language is determined with at least ``min_confidence``. A text that is
    null or has no letters is undetermined regardless of other signals. A null or empty host and a
    null or unknown declared language are ignored. Ties go to the language that sorts first. Rows
    are classified separately even if they share an id, and other columns are ignored.

    Args:
        host: a host name, or any other identifier of each row's source.
        declared: each row's declared language.
    """
    broadcast_model = broadcast_value(df.sparkSession, model)
    host, declared = (
        F.lit("") if column is None else column for column in (host, declared)
    )
    inputs = df.select(
        F.struct(*ids).alias("id"),
        to_utf8_bytes(text).alias("text"),
        F.coalesce(declared, F.lit("")).alias("declared"),
        F.rtrim(F.lower(F.coalesce(host, F.lit(""))), F.lit(".")).alias("host"),
    ).withColumn("suffix", F.regexp_extract("host", r"\.([a-z]+)$", 1))
    id_field = f"id {inputs.schema['id'].dataType.simpleString()}"
    evidence_schema = (
        f"{id_field}, suffix string, host string, evidence array<double>, vote int"
    )
    score_batch = partial(_score_languages, model=broadcast_model)
    evidence = materialize(
        map_batches(inputs, score_batch, evidence_schema, _BATCH_BYTES)
    )

    with_host = evidence.filter("host != ''")
    votes = materialize(_votes_by_level(with_host, len(model.languages)))
    with_votes = salted_join(with_host, votes, ["host"], "id")
    with_votes = with_votes.unionByName(
        evidence.filter("host = ''"), allowMissingColumns=True
    )
    prediction_schema = f"{id_field}, language string, confidence double"
    predictions = map_batches(
        with_votes,
        partial(_predict_languages, model=broadcast_model),
        prediction_schema,
    )
    accepted = (F.col("language") != UNDETERMINED) & (
        F.col("confidence") >= min_confidence
    )
    return predictions.select(
        "id.*", "language", "confidence", accepted.alias("accepted")
    )


def filter_by_language(
    documents: DataFrame, model: LanguageModel, **options: object
) -> DataFrame:
    """Drop rows with a null id and all rows of any id that has a rejected row.

    The remaining rows are unchanged. A model with no trained languages cannot reject anything, so
    only rows with a null id are dropped.
    """
    documents = documents.dropna(subset="doc_id")
    if model.languages == [UNDETERMINED]:
        return documents
    rejected = identify_languages(documents, model, **options).filter("NOT accepted")
    return documents.join(materialize(rejected.select("doc_id")), "doc_id", "left_anti")


@cache
def _folding() -> TextNormalizer:
    return TextNormalizer(lambda character: character if is_letter(character) else " ")


def _hash_trigrams(
    texts: Sequence[bytes], folding: TextNormalizer
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram centred on each letter, and each text's offset."""
    codepoints, offsets = code_points([f" {text} " for text in folding(texts)])
    hashes = np.zeros(len(codepoints) - 2, np.uint32)
    for position in range(3):
        hashes += codepoints[position : position + len(hashes)]
        hashes *= np.uint32(0x9E3779B1)
        hashes ^= hashes >> 15
    letter_indices = np.flatnonzero(codepoints[1:-1] != ord(" "))
    buckets = (hashes[letter_indices] >> (32 - _BUCKET_BITS)).astype(np.intp)
    return buckets, np.searchsorted(letter_indices, offsets)


def _count_trigrams(batch: pa.RecordBatch, folding: Broadcast) -> Columns:
    buckets, offsets = _hash_trigrams(batch["text"].to_pylist(), folding.value)
    labels = batch["lang"].dictionary_encode()
    label_offsets = np.repeat(
        labels.indices.to_numpy() << _BUCKET_BITS, np.diff(offsets)
    )
    counts = np.bincount(label_offsets | buckets)
    nonzero = np.flatnonzero(counts)
    language, bucket = np.divmod(nonzero, 1 << _BUCKET_BITS)
    return {
        "lang": labels.dictionary.take(language),
        "bucket": bucket,
        "count": counts[nonzero],
    }


def _score_languages(batch: pa.RecordBatch, model: Broadcast) -> Columns:
    """Compute each row's per-class log likelihoods (``evidence``) and top class (``vote``)."""
    language_model = model.value
    buckets, offsets = _hash_trigrams(batch["text"].to_pylist(), language_model.folding)
    has_letters = np.diff(offsets) > 0
    evidence = np.zeros((len(batch), len(language_model.languages)))
    for class_index, log_likelihoods in enumerate(language_model.likelihoods):
        sums = np.add.reduceat(
            log_likelihoods.take(buckets), offsets[:-1][has_letters], dtype=float
        )
        evidence[has_letters, class_index] = sums / _OVERLAP
    evidence[~has_letters, :-1] = -np.inf

    tld_languages = [
        _LANGUAGE_BY_TLD.get(tld, "") for tld in batch["suffix"].to_pylist()
    ]
    for hints, odds in (
        (batch["declared"].to_pylist(), _DECLARED_ODDS),
        (tld_languages, _TLD_ODDS),
    ):
        evidence += np.log(odds) * np.equal.outer(
            np.array(hints, object), language_model.languages
        )
    return {
        **{name: batch[name] for name in ("id", "suffix", "host")},
        "evidence": evidence.tolist(),
        "vote": (evidence + np.log(language_model.prior)).argmax(axis=1),
    }


def _votes_by_level(evidence: DataFrame, num_classes: int) -> DataFrame:
    """Return each host's per-class vote counts at the host, domain and TLD levels."""
    votes = F.array(*(F.count_if(F.col("vote") == i) for i in range(num_classes)))
    hosts = evidence.groupBy("suffix", "host").agg(votes.alias("host_votes"))
    domain = F.coalesce(
        F.nullif(F.regexp_extract("host", _DOMAIN_PATTERN, 1), F.lit("")), "host"
    )
    result = hosts = materialize(hosts.withColumn("domain", domain))
    totals = F.array(*(F.sum(F.col("host_votes")[i]) for i in range(num_classes)))
    for level in ("domain", "suffix"):
        level_votes = hosts.groupBy(level).agg(totals.alias(f"{level}_votes"))
        counts = hosts.groupBy(level).count()
        result = salted_join(result, level_votes, [level], "host", counts=counts)
    return result.drop("domain", "suffix")


def _predict_languages(batch: pa.RecordBatch, model: Broadcast) -> Columns:
    """Combine evidence and prior. Each level excludes its child's votes to avoid double counting."""
    language_model = model.value
    num_classes = len(language_model.languages)
    row_votes = np.eye(num_classes)[batch["vote"].to_numpy()]

    def get_level_votes(level: str) -> np.ndarray:
        votes = row_votes.copy()
        vote_column = batch[f"{level}_votes"]
        votes[np.array(vote_column.is_valid())] = (
            vote_column.flatten().to_numpy().reshape(-1, num_classes)
        )
        return votes

    prior = language_model.prior
    levels = [*map(get_level_votes, _HOST_LEVELS), row_votes]
    for votes, child_votes in zip(levels, levels[1:]):
        counts = votes - child_votes + _SMOOTHING_ROWS * prior
        prior = counts / counts.sum(axis=1, keepdims=True)
    # Mix in the global prior, since even a monolingual host can have a row in any language.
    prior = (1 - _UNSEEN_SHARE) * prior + _UNSEEN_SHARE * language_model.prior

    scores = batch["evidence"].flatten().to_numpy().reshape(-1, num_classes) + np.log(
        prior
    )
    odds = np.exp(scores - scores.max(axis=1, keepdims=True))
    language = pa.array(language_model.languages).take(scores.argmax(axis=1))
    return {"id": batch["id"], "language": language, "confidence": 1 / odds.sum(axis=1)}
