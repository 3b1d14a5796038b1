"""Toxicity scoring with a weighted lexicon.

Texts and terms are normalized so that homoglyphs, leetspeak and invisible characters cannot evade
matching. A single Aho-Corasick automaton then finds all terms and exception phrases in one pass.
The weights of terms outside exception phrases are summed, normalized by text length and converted
to a probability. Accents are preserved because they distinguish real words.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, partial
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskwatch.llm.tasks import Columns, as_columns, map_batches, broadcast_value
from deskwatch.llm.text import TextNormalizer, is_letter, to_utf8_bytes
from deskwatch.sources.scratch import materialize

# Common English insults and profanity.
COMMON_INSULTS = tuple("""
    arsehole asshole bastard bitch bullshit clown coward creep cretin disgusting douchebag dumb
    dumbass fool freak fuck* garbage halfwit idiot* imbecile jackass jerk liar loser lowlife moron*
    nitwit pathetic prick scum* shit* slut stupid* trash twat ugly useless vermin wanker whore
    worthless
    """.split())
# Benign phrases that contain a common insult.
DEFAULT_EXCEPTIONS = (
    "circus clown",
    "clown fish",
    "feature creep",
    "fool proof",
    "garbage can",
    "garbage collect*",
    "idiot proof",
    "keep it simple stupid",
    "knee jerk",
    "pathetic fallacy",
    "pin prick",
    "scope creep",
    "soap scum",
    "take out the trash",
    "trash bag",
    "trash bin",
    "trash can",
    "trash collection",
)
# Maps lowercase Cyrillic and Greek letters to the Latin letters they or their capitals resemble.
_HOMOGLYPHS = {
    **dict(zip("авекмнорстухіјѕһԁԛԝӏ", "abekmhopctyxijshdqwl")),
    **dict(zip("αβεζηικμνορτυχω", "abeznikmvoptuxw")),
}
# Leetspeak substitutions. Since 1 can stand for either i or l, both letters normalize to i.
_SUBSTITUTES = dict(zip("01345789@$!l", "oieastbgasii"))
_SYMBOLS = "@$!"
# Added to every text's word count so that a single term does not dominate a short text's score.
_PADDING_WORDS = 100

# Without labels, it takes about two insults per hundred words to classify a text as toxic.
_DEFAULT_TERM_WEIGHT = 5.0

_STEM_LENGTHS = (4, 5, 6, 7)
_MIN_TOXIC_TEXTS = 2
_MIN_LIFT = 4
# Critical value of the G statistic at p = 0.01.
_MIN_CHI_SQUARE = 6.63
_LASSO, _RIDGE = 0.05, 0.002
_FITTING_STEPS = 400


@dataclass(frozen=True)
class Lexicon:
    """Term weights, bias and exception phrases used for toxicity scoring.

    Attributes:
        weights: weight per word or phrase. A trailing ``*`` makes the last word a prefix match.
        bias: log odds of a text with no matching terms.
        exceptions: phrases within which term matches are ignored.
    """

    weights: Mapping[str, float]
    bias: float = -4.0
    exceptions: Sequence[str] = DEFAULT_EXCEPTIONS


DEFAULT_LEXICON = Lexicon(dict.fromkeys(COMMON_INSULTS, _DEFAULT_TERM_WEIGHT))


def score_toxicity(
    documents: DataFrame, lexicon: Lexicon = DEFAULT_LEXICON
) -> DataFrame:
    """Return each row's ``doc_id``, toxicity ``score`` from 0 to 1, and matched ``terms``.

    The score depends only on the text. Rows are scored independently, regardless of id, with no
    shuffle. Null and empty texts are scored from the bias alone. Other columns are ignored.
    """
    terms = list(lexicon.weights)
    weights = np.array(list(lexicon.weights.values()), float)
    matcher = broadcast_value(
        documents.sparkSession, _Matcher(terms, lexicon.exceptions, _folding())
    )
    bias = lexicon.bias

    def score_batch(batch: pa.RecordBatch) -> Columns:
        densities = list(matcher.value.densities(batch["text"].to_pylist()))
        totals = [
            sum(weights[term_id] * density for term_id, density in row.items())
            for row in densities
        ]
        return {
            "doc_id": batch["doc_id"],
            "score": _logistic(bias + np.array(totals, float)),
            "terms": [sorted(terms[term_id] for term_id in row) for row in densities],
        }

    texts = documents.select(
        F.col("doc_id").cast("bigint"), to_utf8_bytes("text").alias("text")
    )
    return map_batches(
        texts, score_batch, "doc_id bigint, score double, terms array<string>", 1 << 20
    )


def learn_lexicon(
    documents: DataFrame,
    labels: DataFrame,
    exceptions: Sequence[str] = DEFAULT_EXCEPTIONS,
    max_examples: int = 40_000,
    max_terms: int = 2_000,
    known_terms: Sequence[str] = COMMON_INSULTS,
) -> Lexicon:
    """Learn terms and weights from the documents that ``labels`` marks as ``toxic`` 0 or 1.

    Candidates are words and prefixes that are significantly more frequent in toxic texts. A sparse
    logistic regression then selects and weights them. Null labels are ignored, texts are
    deduplicated, and conflicting labels resolve to toxic. If either class has no examples, the
    lexicon contains only the known terms, with a default weight.

    Args:
        max_examples: maximum number of labelled rows to use, sampled by a hash of their id.
        max_terms: maximum number of candidate terms, which bounds the size of the lexicon.
        known_terms: additional candidates. Those not contradicted by the labels also get a shared
            weight, so a few examples of some of them generalize to the rest.
    """
    spark = documents.sparkSession
    valid_labels = labels.select("doc_id", F.col("toxic").cast("int")).filter(
        "toxic IN (0, 1)"
    )
    sampled_labels = valid_labels.orderBy(F.xxhash64("doc_id"), F.desc("toxic")).limit(
        max_examples
    )
    texts = documents.select("doc_id", to_utf8_bytes("text").alias("text"))
    texts = texts.join(F.broadcast(sampled_labels), "doc_id")
    examples = materialize(texts.groupBy("text").agg(F.max("toxic").alias("toxic")))
    total_count, toxic_count = examples.agg(
        F.count("*"), F.count_if(F.col("toxic") == 1)
    ).first()
    if toxic_count in (0, total_count):
        return Lexicon(
            dict.fromkeys(known_terms, _DEFAULT_TERM_WEIGHT), exceptions=exceptions
        )

    count_batch = partial(_count_terms, folding=broadcast_value(spark, _folding()))
    term_counts = map_batches(
        examples, count_batch, "term string, toxic bigint, clean bigint"
    )
    candidates = _select_discriminative_terms(
        term_counts, toxic_count, total_count - toxic_count
    ).limit(max_terms)
    learned_terms = _drop_redundant_stems(
        dict(candidates.select("term", "toxic").collect())
    )
    terms = [*known_terms, *_filter_uncovered_terms(learned_terms, known_terms)]

    featurize = partial(
        _extract_features,
        matcher=broadcast_value(spark, _Matcher(terms, exceptions, _folding())),
    )
    features = map_batches(
        examples, featurize, "toxic int, terms array<int>, amounts array<double>"
    )
    weights, bias = _fit_term_weights(
        features.toArrow().combine_chunks(), len(terms), len(known_terms)
    )
    nonzero_weights = {
        term: weight for term, weight in zip(terms, weights.round(4).tolist()) if weight
    }
    return Lexicon(nonzero_weights, round(bias, 4), exceptions)


@cache
def _folding() -> TextNormalizer:
    def normalize_char(char: str) -> str:
        is_word_char = is_letter(char) or char.isdigit() or char in _SYMBOLS
        return _HOMOGLYPHS.get(char, char) if is_word_char else " "

    return TextNormalizer(normalize_char)


def _normalize_texts(texts: Sequence[bytes], folding: TextNormalizer) -> Iterator[str]:
    """Yield texts as normalized, space-padded words, dropping numbers and word-final symbols."""
    for text in folding(texts):
        words = (word.rstrip(_SYMBOLS).lstrip("!") for word in text.split())
        normalized = " ".join(
            ["", *(word for word in words if word and not word.isdigit()), ""]
        )
        for char, replacement in _SUBSTITUTES.items():
            normalized = normalized.replace(char, replacement)
        yield normalized


class _Matcher:
    """An Aho-Corasick matcher for terms and exception phrases."""

    def __init__(
        self, terms: Sequence[str], exceptions: Iterable[str], folding: TextNormalizer
    ):
        self._folding = folding
        self._automaton = ahocorasick.Automaton()
        phrases = [*terms, *exceptions]
        patterns = _normalize_texts([phrase.encode() for phrase in phrases], folding)
        for index, (phrase, pattern) in enumerate(zip(phrases, patterns)):
            pattern = pattern[:-1] if phrase.endswith("*") else pattern
            if pattern.strip():
                term_id = index if index < len(terms) else None
                self._automaton.add_word(pattern, (term_id, len(pattern)))
        self._automaton.make_automaton()

    def densities(self, texts: Sequence[bytes]) -> Iterator[dict[int, float]]:
        """Yield length-normalized term counts per text, excluding matches inside exceptions."""
        for text in _normalize_texts(texts, self._folding):
            matches = self._automaton.iter(text) if len(self._automaton) else ()
            # Sort so that an exception precedes every match it contains.
            spans = sorted(
                (end - length, -end, term_id) for end, (term_id, length) in matches
            )
            counts, exception_end = Counter(), -1
            for _, negated_end, term_id in spans:
                if term_id is None:
                    exception_end = max(exception_end, -negated_end)
                elif -negated_end > exception_end:
                    counts[term_id] += 1
            scale = _PADDING_WORDS / (_PADDING_WORDS + text.count(" ") - 1)
            yield {term_id: count * scale for term_id, count in counts.items()}


def _count_terms(examples: pa.RecordBatch, folding: Broadcast) -> Columns:
    """Compute the toxic and clean document frequencies of each word and prefix in a batch."""
    clean_counts, toxic_counts = counts_by_label = Counter(), Counter()
    texts = _normalize_texts(examples["text"].to_pylist(), folding.value)
    for text, label in zip(texts, examples["toxic"].to_pylist()):
        words = set(text.split())
        stems = {
            f"{word[:length]}*"
            for length in _STEM_LENGTHS
            for word in words
            if len(word) >= length
        }
        counts_by_label[label].update(chain(words, stems))
    terms = list(clean_counts.keys() | toxic_counts.keys())
    return {
        "term": terms,
        "toxic": [toxic_counts.get(term, 0) for term in terms],
        "clean": [clean_counts.get(term, 0) for term in terms],
    }


def _select_discriminative_terms(
    term_counts: DataFrame, toxic_count: int, clean_count: int
) -> DataFrame:
    """Return terms that are much more frequent in toxic texts, by descending G statistic."""
    toxic = F.col("toxic")
    clean = F.col("clean")
    total = toxic_count + clean_count

    def g_contribution(
        observed: Column, column_total: Column, row_total: int
    ) -> Column:
        expected = column_total * (row_total / total)
        return F.when(observed > 0, 2 * observed * F.ln(observed / expected)).otherwise(
            0.0
        )

    doc_freq = toxic + clean
    g_statistic = sum(
        g_contribution(class_freq, doc_freq, class_size)
        + g_contribution(class_size - class_freq, total - doc_freq, class_size)
        for class_freq, class_size in ((toxic, toxic_count), (clean, clean_count))
    )
    return (
        term_counts.groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter(toxic >= _MIN_TOXIC_TEXTS)
        .filter(toxic / toxic_count >= _MIN_LIFT * clean / clean_count)
        .filter(g_statistic >= _MIN_CHI_SQUARE)
        .orderBy(g_statistic.desc(), "term")
    )


def _drop_redundant_stems(toxic_counts: Mapping[str, int]) -> list[str]:
    """Drop prefixes that match no more toxic texts than a longer term does."""
    redundant_stems = {
        stem
        for term, count in toxic_counts.items()
        for stem in (f"{term.rstrip('*')[:length]}*" for length in _STEM_LENGTHS)
        if stem != term and toxic_counts.get(stem) == count
    }
    return [term for term in toxic_counts if term not in redundant_stems]


def _filter_uncovered_terms(
    terms: Sequence[str], known_terms: Sequence[str]
) -> list[str]:
    """Return the terms that are not fully covered by a known term."""
    # Probe with a dummy suffix: a known term that matches it also matches any other suffix.
    probes = [term.replace("*", "qq").encode() for term in terms]
    matches = _Matcher(known_terms, (), _folding()).densities(probes)
    return [term for term, known_matches in zip(terms, matches) if not known_matches]


def _extract_features(examples: pa.RecordBatch, matcher: Broadcast) -> Columns:
    densities = matcher.value.densities(examples["text"].to_pylist())
    feature_columns = as_columns(
        [(list(row), list(row.values())) for row in densities], ["terms", "amounts"]
    )
    return {"toxic": examples["toxic"], **feature_columns}


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _fit_term_weights(
    features: pa.Table, term_count: int, known_count: int
) -> tuple[np.ndarray, float]:
    """Fit term weights and a bias. The first ``known_count`` terms may share an extra weight."""
    (batch,) = features.to_batches()
    labels = batch["toxic"].to_numpy()
    rows = batch["terms"].value_parent_indices().to_numpy()
    terms, densities = (
        batch[name].flatten().to_numpy() for name in ("terms", "amounts")
    )
    clean_rates, toxic_rates = (
        np.bincount(terms, labels[rows] == label, term_count) / np.sum(labels == label)
        for label in (0, 1)
    )
    is_shared = (np.arange(term_count) < known_count) & (
        toxic_rates >= _MIN_LIFT * clean_rates
    )
    shared_densities = np.bincount(rows, densities * is_shared[terms], len(labels))

    all_rows = np.arange(len(labels))
    *term_weights, shared_weight, bias = _fit_logistic_regression(
        labels,
        np.concatenate([rows, all_rows, all_rows]),
        np.concatenate([terms, np.repeat([term_count, term_count + 1], len(labels))]),
        np.concatenate([densities, shared_densities, np.ones(len(labels))]),
    )
    return np.array(term_weights) + shared_weight * is_shared, float(bias)


def _fit_logistic_regression(
    labels: np.ndarray, rows: np.ndarray, terms: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Return non-negative weights followed by a bias, via accelerated projected gradient descent."""
    curvature = (
        np.bincount(terms, values * np.bincount(rows, values)[rows]) / 4 + _RIDGE
    )
    is_term = np.arange(len(curvature)) < len(curvature) - 1
    weights = lookahead = np.zeros(len(curvature))
    for step in range(_FITTING_STEPS):
        errors = _logistic(np.bincount(rows, values * lookahead[terms])) - labels
        gradient = np.bincount(terms, values * errors[rows]) + is_term * (
            _LASSO + _RIDGE * lookahead
        )
        new_weights = np.maximum(
            lookahead - gradient / curvature, np.where(is_term, 0, -np.inf)
        )
        weights, lookahead = new_weights, new_weights + step / (step + 3) * (
            new_weights - weights
        )
    return weights
