"""Bayesian language identification from a row's text, declared language tag and URL.

    P(language | row)  ~  P(text | language) * P(declared | language) * P(language | host)

The text likelihood comes from a byte trigram model. The other two factors are estimated without
labels, from rows whose text alone gives a high-confidence prediction (a *vote*): the reliability of
each declared language, and the language distribution of each host. Counts are smoothed
hierarchically: host towards domain, domain towards URL suffix, and suffix towards a mixture of the
corpus distribution and the main language of the suffix's country.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    create_map,
    explode,
    lit,
    lower,
    map_from_entries,
    nullif,
    regexp_extract,
    sequence,
    struct,
    transform,
    when,
    zeroifnull,
)

from rosterlake.llm.arrays import RaggedArray, to_struct_array
from rosterlake.llm.rows import unpack_rows
from rosterlake.llm.tasks import (
    iter_chunk_ranges,
    map_batches,
    map_texts,
    prepare_workers,
    utf8_bytes,
)
from rosterlake.sources.scratch import materialize

UNDETERMINED = "und"

# Country-code TLDs with one dominant language, keyed by that language.
COUNTRY_SUFFIXES = {
    "de": "at de li",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe",
    "fr": "fr mc",
    "it": "it",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "sv": "se",
    "tr": "tr",
    "zh": "cn tw",
}

# Model size limits. More languages mean fewer buckets each, and so more trigram hash collisions.
_MODEL_CELLS, _MAX_BUCKET_BITS = 1 << 23, 17
_SMOOTHING_WEIGHT = 0.05
# Each byte appears in three trigrams, so scale down to avoid triple-counting it.
_TRIGRAM_WEIGHT = 1 / 3
_CONCLUSIVE_CONFIDENCE = 0.95
# Pseudocount, in rows, for each level's prior and for the prior on declared-language reliability.
_PRIOR_PSEUDOCOUNT = 10
_COUNTRY_SHARE, _HONEST_SHARE = 0.7, 0.8
# Probability mass reserved for exceptions, however skewed a host's or declared tag's counts are.
_EXCEPTION_RATE = 0.02

_SPACE_BYTE = ord(" ")
_LETTER_TABLE = bytes(
    b if b > 127 or chr(b).isalpha() else _SPACE_BYTE for b in range(256)
).lower()
_PRIOR_LEVELS = ("suffix", "domain", "host", "declared")


def _hash_trigrams(texts: RaggedArray, bucket_bits: int) -> RaggedArray:
    """Return the hash bucket of the trigram centered on each letter byte."""
    letters = np.frombuffer(texts.values.tobytes().translate(_LETTER_TABLE), np.uint8)
    prev_bytes = np.roll(letters, 1)
    next_bytes = np.roll(letters, -1)
    first_indices, last_indices = texts.ends_of_rows()
    prev_bytes[first_indices] = next_bytes[last_indices] = _SPACE_BYTE
    codes = (
        prev_bytes.astype(np.uint32) << 16 | letters.astype(np.uint32) << 8 | next_bytes
    )
    positions = texts.places(letters != _SPACE_BYTE)
    buckets = codes.take(positions.values) * np.uint32(0x9E3779B1) >> (32 - bucket_bits)
    return positions.with_values(buckets.astype(np.intp))


def _normalize(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class TrigramModel:
    """Trigram log-likelihoods per language. The last is ``und``, with a uniform distribution."""

    languages: list[str]
    bucket_bits: int
    log_likelihoods: np.ndarray

    def weigh(self, texts: RaggedArray) -> pa.Array:
        """Return each text's normalized ``likelihoods`` and its ``vote`` (null if inconclusive)."""
        trigrams = _hash_trigrams(texts, self.bucket_bits)
        rows = (
            trigrams.with_values(row.take(trigrams.values))
            for row in self.log_likelihoods
        )
        log_scores = _TRIGRAM_WEIGHT * np.column_stack(
            [row.sums() for row in rows]
        ).astype(float)
        likelihoods = _normalize(
            np.exp(log_scores - log_scores.max(axis=1, keepdims=True))
        )
        is_uncertain = (likelihoods.max(axis=1) < _CONCLUSIVE_CONFIDENCE) | (
            trigrams.lengths == 0
        )
        likelihoods[trigrams.lengths == 0, :-1] = 0
        vote = pa.array(likelihoods.argmax(axis=1), pa.int32(), mask=is_uncertain)
        return to_struct_array(likelihoods=list(likelihoods), vote=vote)


def parse_language_code(tag: Column) -> Column:
    """Extract the language code from a tag such as ``en-GB`` or ``DE``; null if none or ``und``."""
    code = regexp_extract(lower(tag), r"^\s*([a-z]{2,3})(?![a-z])", 1)
    return when(~code.isin("", UNDETERMINED), code)


def extract_declared_language(html: Column) -> Column:
    """Extract the ``html`` element's language tag, falling back to Content-Language ``meta``."""
    value_regex = r"""\s*=\s*["']?([\w-]+)"""
    html_regex = rf"(?i)<html\b[^<>]*?[\s:]lang{value_regex}"
    meta_regex = rf"(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent{value_regex}"
    tags = (
        nullif(regexp_extract(html, regex, 1), lit(""))
        for regex in (html_regex, meta_regex)
    )
    return coalesce(*tags)


def train_trigram_model(labelled_df: DataFrame) -> TrigramModel:
    """Train a trigram model on ``text`` labelled by ``lang``, skipping rows that lack either."""
    prepare_workers(labelled_df.sparkSession)
    code = parse_language_code(col("lang"))
    training_df = labelled_df.select(
        code.alias("code"), utf8_bytes().alias("data")
    ).dropna()
    languages = sorted(
        row.code for row in training_df.select("code").distinct().collect()
    )
    bucket_bits = min(
        (_MODEL_CELLS // (len(languages) + 1)).bit_length() - 1, _MAX_BUCKET_BITS
    )
    num_cells = (len(languages) + 1) << bucket_bits

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_cells, np.int64)
        for batch in batches:
            texts = RaggedArray.of_binary(batch["data"])
            offsets = (
                np.searchsorted(languages, batch["code"].to_pylist()) << bucket_bits
            )
            for start, end in iter_chunk_ranges(texts):
                trigrams = _hash_trigrams(texts.rows(start, end), bucket_bits)
                np.add.at(
                    counts,
                    trigrams.values + offsets[start:end].repeat(trigrams.lengths),
                    1,
                )
        yield pa.record_batch({"cell": np.flatnonzero(counts), "n": counts[counts > 0]})

    partial_counts_df = training_df.mapInArrow(count_trigrams, "cell bigint, n bigint")
    totals = partial_counts_df.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((len(languages) + 1, 1 << bucket_bits), np.float32)
    counts.flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    counts[-1] = 1
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    smoothed = (1 - _SMOOTHING_WEIGHT) * frequencies + _SMOOTHING_WEIGHT / (
        1 << bucket_bits
    )
    return TrigramModel([*languages, UNDETERMINED], bucket_bits, np.log(smoothed))


def _parse_url_parts(url: Column) -> dict[str, Column]:
    """Parse a URL into ``host``, registered ``domain`` and ``suffix``, each null if absent."""

    def extract_or_null(column: Column, pattern: str) -> Column:
        return nullif(regexp_extract(column, pattern, 1), lit(""))

    host = regexp_extract(
        lower(url), r"^\s*(?:[a-z]*:?//)?(?:[^/?#@]*@)?([^/:?#\s]{0,253})", 1
    )
    return {
        "suffix": extract_or_null(host, r"\.([^.\d]+)$"),
        "domain": extract_or_null(
            host, r"([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.\D\D|[^.\d]+))$"
        ),
        "host": nullif(host, lit("")),
    }


def _aggregate_votes(scored_df: DataFrame, num_languages: int) -> DataFrame:
    """Count the ``votes`` per language for each ``level`` and ``key``."""
    keys = {level: col(level) for level in _PRIOR_LEVELS}
    keys |= {"corpus": lit(""), "declaring": when(col("declared").isNotNull(), "")}
    by_level = create_map(
        *(part for level, key in keys.items() for part in (lit(level), key))
    )
    language_ids = sequence(lit(0), lit(num_languages - 1))
    return (
        scored_df.select("vote", explode(by_level).alias("level", "key"))
        .dropna()
        .groupBy("level", "key", "vote")
        .count()
        .groupBy("level", "key")
        .agg(map_from_entries(collect_list(struct("vote", "count"))).alias("counts"))
        .withColumn(
            "votes", transform(language_ids, lambda i: zeroifnull(col("counts")[i]))
        )
        .drop("counts")
    )


@dataclass(frozen=True)
class _BayesianCombiner:
    """Applies Bayes' rule per batch, given vote totals for all rows and for rows with a tag."""

    languages: np.ndarray
    is_wanted: np.ndarray
    corpus_votes: np.ndarray
    declaring_votes: np.ndarray

    def decide(self, evidence: pa.StructArray) -> pa.Array:
        likelihoods = self._matrix(evidence, "likelihoods")
        vote_index = np.asarray(evidence.field("vote").fill_null(-1))[:, None]
        own_vote = vote_index == np.arange(len(self.languages))
        factors = (
            self._host_prior(evidence, own_vote),
            self._declaration_likelihood(evidence, own_vote),
        )
        for factor in factors:
            likelihoods *= _normalize(factor) + _EXCEPTION_RATE / len(self.languages)
        posterior = _normalize(likelihoods)
        return to_struct_array(
            language=self.languages[posterior.argmax(axis=1)],
            confidence=posterior.max(axis=1),
            accepted=posterior[:, self.is_wanted].sum(axis=1) > 0.5,
        )

    def _host_prior(self, evidence: pa.StructArray, own_vote: np.ndarray) -> np.ndarray:
        lang_by_tld = {
            tld: code for code, tlds in COUNTRY_SUFFIXES.items() for tld in tlds.split()
        }
        country_prior = self._marks(
            list(map(lang_by_tld.get, evidence.field("suffix").to_pylist()))
        )
        corpus_prior = _normalize(self.corpus_votes - own_vote + 1)
        prior = _normalize(
            (1 - _COUNTRY_SHARE) * corpus_prior + _COUNTRY_SHARE * country_prior
        )
        for level in ("suffix", "domain", "host"):
            prior = _normalize(
                self._other_votes(evidence, level, own_vote)
                + _PRIOR_PSEUDOCOUNT * prior
            )
        return prior

    def _declaration_likelihood(
        self, evidence: pa.StructArray, own_vote: np.ndarray
    ) -> np.ndarray:
        declared = evidence.field("declared")
        mislabel_prob = (1 - _HONEST_SHARE) / len(self.languages)
        prior = np.where(
            self._marks(declared.to_pylist()), _HONEST_SHARE, mislabel_prob
        )
        tag_votes = (
            self._other_votes(evidence, "declared", own_vote)
            + _PRIOR_PSEUDOCOUNT * prior
        )
        likelihood = tag_votes / (self.declaring_votes - own_vote + _PRIOR_PSEUDOCOUNT)
        return np.where(np.asarray(declared.is_valid())[:, None], likelihood, 1)

    def _other_votes(
        self, evidence: pa.StructArray, level: str, own_vote: np.ndarray
    ) -> np.ndarray:
        """Return leave-one-out vote counts, so that a row's own text is not counted twice."""
        return np.maximum(self._matrix(evidence, f"{level}_votes") - own_vote, 0)

    def _marks(self, codes: list[str | None]) -> np.ndarray:
        return np.array(codes, object)[:, None] == self.languages

    def _matrix(self, evidence: pa.StructArray, name: str) -> np.ndarray:
        lists = evidence.field(name)
        matrix = np.zeros((len(evidence), len(self.languages)))
        matrix[np.asarray(lists.is_valid())] = np.reshape(
            lists.flatten(), (-1, matrix.shape[1])
        )
        return matrix


def identify_languages(
    df: DataFrame,
    model: TrigramModel,
    url: Column | None = None,
    declared: Column | None = None,
    wanted: Sequence[str] | None = None,
) -> DataFrame:
    """Return ``df`` with ``text`` replaced by ``language``, ``confidence`` and ``accepted``.

    ``url`` is a row's URL or source name, and ``declared`` is its language tag. A row is accepted
    if the total posterior probability of the ``wanted`` languages (by default, all that the model
    was trained on) exceeds 0.5. Texts are read once, in full, and never shuffled.

    A text that is null, has no letters or matches no known language is labelled ``und``. Null or
    unparseable URLs and tags are ignored. Ties are broken alphabetically. Duplicate rows are all
    returned, and each one votes. Existing columns with the output names are overwritten. Empty
    input gives empty output, and a model trained on no rows labels every row ``und``.
    """
    spark = df.sparkSession
    prepare_workers(spark)
    broadcast_model = spark.sparkContext.broadcast(model)
    null_string = lit(None).cast("string")
    keys = _parse_url_parts(null_string if url is None else url)
    keys["declared"] = parse_language_code(
        null_string if declared is None else declared
    )
    scores_schema = "likelihoods array<double>, vote int"
    scores = map_texts(lambda texts: broadcast_model.value.weigh(texts), scores_schema)
    scored_df = df.select(
        struct("*").withField("text", null_string).alias("row"),
        *(key.alias(level) for level, key in keys.items()),
        scores.alias("weights"),
    )
    scored_df = materialize(
        scored_df.select("row", *_PRIOR_LEVELS, "weights.*"), "language-weights"
    )
    votes_df = materialize(
        _aggregate_votes(scored_df, len(model.languages)), "language-votes"
    )

    for level in _PRIOR_LEVELS:
        level_votes_df = votes_df.filter(col("level") == level).select("key", "votes")
        scored_df = scored_df.join(
            level_votes_df.toDF(level, f"{level}_votes"), level, "left"
        )
    totals = dict(
        votes_df.filter("level IN ('corpus', 'declaring')").drop("key").collect()
    )
    combiner = _BayesianCombiner(
        np.array(model.languages, object),
        np.isin(
            model.languages, model.languages[:-1] if wanted is None else list(wanted)
        ),
        *(np.array(totals.get(level, 0)) for level in ("corpus", "declaring")),
    )
    prediction_schema = "language string, confidence double, accepted boolean"
    prediction = map_batches(
        combiner.decide, prediction_schema, struct(*scored_df.drop("row").columns)
    )
    output_cols = {
        name: col("verdict")[name] for name in ("language", "confidence", "accepted")
    }
    return unpack_rows(scored_df.withColumn("verdict", prediction), **output_cols).drop(
        "text"
    )
