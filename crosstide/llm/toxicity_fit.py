"""Fit a toxicity model's token log-odds and probability calibration on labelled documents."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    explode_outer,
    lit,
    log,
    log1p,
    size,
    struct,
    when,
    xxhash64,
)

from crosstide.llm.batches import split_batches_by_size
from crosstide.llm.sketches import BottomKSketcher
from crosstide.llm.toxicity import (
    MAX_BATCH_BYTES,
    STEM_LENGTHS,
    UNITS_PER_NAT,
    WORD_END_MARKER,
    ToxicityModel,
    to_valid_utf8,
    split_words,
    extract_tokens,
)
from crosstide.scratch import materialize

# "Uses" count every occurrence; "mentions" count distinct (word, document) pairs. Different words sharing a stem
# therefore add evidence for that stem, while repeats of the same word do not.
_COUNT_COLUMNS = (
    "clean_uses",
    "toxic_uses",
    "clean_mentions",
    "toxic_mentions",
    "docs",
)
# Tokens below this document frequency are never significant and are excluded from the number of hypotheses tested.
_MIN_DOC_FREQUENCY = 3
# Per class, a token's Dirichlet pseudo-count is this fraction of its pooled count plus this constant.
_PRIOR_SHARE, _PRIOR_FLOOR = 0.01, 0.1
# Extra pseudo-count, split by the class ratio of all words containing the token, including those in the vocabulary.
_STEM_PRIOR_COUNT = 4


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 200_000,
    max_tokens: int = 100_000,
) -> ToxicityModel:
    """Fit a toxicity model on ``docs``, using the ``toxic`` label (1 or 0) of each ``doc_id`` in ``labels``.

    Samples at most ``max_rows`` labelled ids by hash and keeps at most the ``max_tokens`` most significant tokens.
    Label rows containing a null are ignored, and an id with conflicting labels is treated as toxic. If no token
    separates the classes, or a class is missing, the model returns a constant score below 0.5.
    """
    examples = _build_training_examples(docs, _sample_labels(labels, max_rows))
    partial_counts = examples.mapInArrow(
        _count_tokens,
        ", ".join(["token string", *(f"{name} long" for name in _COUNT_COLUMNS)]),
    )
    counts = materialize(
        partial_counts.groupBy("token").agg(
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
        )
    )

    word_sums = [
        F.sum(when(col("token").endswith(WORD_END_MARKER), col(name)))
        for name in _COUNT_COLUMNS[:-1]
    ]
    is_candidate = col("docs") >= _MIN_DOC_FREQUENCY
    totals = counts.agg(*word_sums, count_if(is_candidate)).first()
    clean_uses, toxic_uses, clean_mentions, toxic_mentions, num_hypotheses = totals
    if not (clean_uses and toxic_uses and num_hypotheses):
        return ToxicityModel()

    # Correct for multiple testing: the threshold allows about one false positive across all tokens.
    llr = _toxic_log_likelihood_ratio(
        toxic_mentions / (toxic_mentions + clean_mentions)
    )
    significant = counts.filter(
        is_candidate & (llr > float(np.log(num_hypotheses)))
    ).orderBy(llr.desc(), "token")
    token_counts = {
        row.token: (row.clean_uses, row.toxic_uses)
        for row in significant.limit(max_tokens).collect()
    }
    if not token_counts:
        return ToxicityModel()
    return _calibrate(_fit_log_odds(token_counts, (clean_uses, toxic_uses)), examples)


def _sample_labels(labels: DataFrame, max_rows: int) -> DataFrame:
    """Sample the labelled ids with the smallest hashes, pre-filtering by hash so that few rows need sorting."""
    binary_labels = labels.select(
        "doc_id", (col("toxic").cast("int") > 0).cast("int").alias("toxic")
    ).dropna()
    doc_labels = binary_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample_key = xxhash64("doc_id") / 2.0**64 + 0.5
    return (
        doc_labels.filter(sample_key * doc_labels.count() <= 2 * max_rows)
        .orderBy(sample_key)
        .limit(max_rows)
    )


def _build_training_examples(docs: DataFrame, sampled_labels: DataFrame) -> DataFrame:
    """Return ``text`` and ``toxic`` for the sampled documents, with near-duplicates removed.

    Duplicates aren't independent evidence: a widely copied toxic text would make all its rare words look toxic. A
    document is kept only if it has the lowest id in its class for at least half of the hashes in its sketch.
    """
    texts = docs.select("doc_id", to_valid_utf8("text").alias("text"))
    sketched = texts.join(broadcast(sampled_labels), "doc_id").withColumn(
        "sketch", BottomKSketcher(16, 3).sketch("text")
    )
    doc_struct = struct("doc_id", size("sketch").alias("size")).alias("claim")
    doc_hashes = sketched.select(
        "toxic", doc_struct, explode_outer("sketch").alias("hash")
    )
    min_id_counts = (
        doc_hashes.groupBy("hash", "toxic")
        .agg(F.min("claim").alias("claim"))
        .groupBy("claim", "toxic")
        .count()
    )
    deduped_labels = (
        min_id_counts.filter(2 * col("count") >= col("claim.size"))
        .select("claim.doc_id", "toxic")
        .distinct()
    )
    return texts.join(broadcast(materialize(deduped_labels)), "doc_id").select(
        "text", "toxic"
    )


def _count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial token counts for each batch: uses and mentions per class, and document frequency."""
    for batch in split_batches_by_size(batches, MAX_BATCH_BYTES):
        words = split_words(batch["text"])
        labels = batch["toxic"].to_numpy()
        vocabulary = words.spellings.dictionary_encode()
        word_ids = vocabulary.indices.to_numpy().astype(np.int64)[words.spelling]
        doc_indices = np.repeat(np.arange(len(batch)), np.diff(words.text_bounds))
        pair_keys, pair_counts = np.unique(
            word_ids * len(batch) + doc_indices, return_counts=True
        )
        pair_words, pair_docs = np.divmod(pair_keys, len(batch))
        for tokens in extract_tokens(vocabulary.dictionary):
            encoded = tokens.dictionary_encode(null_encoding="encode")
            token_ids = encoded.indices.to_numpy().astype(np.int64)[pair_words]
            bin_ids = 2 * token_ids + labels[pair_docs]
            num_bins = 2 * len(encoded.dictionary)
            uses = np.bincount(bin_ids, pair_counts, num_bins).astype(np.int64)
            mentions = np.bincount(bin_ids, minlength=num_bins)
            doc_freq = np.bincount(
                np.unique_counts(token_ids * len(batch) + pair_docs).values
                // len(batch)
            )
            columns = [
                encoded.dictionary.cast(pa.string()),
                uses[::2],
                uses[1::2],
                mentions[::2],
                mentions[1::2],
                doc_freq,
            ]
            yield pa.record_batch(columns, ["token", *_COUNT_COLUMNS]).drop_null()


def _toxic_log_likelihood_ratio(base_rate: float) -> Column:
    """Return the one-sided log-likelihood ratio of a token's toxic mention rate; 0 unless it exceeds ``base_rate``."""
    toxic = col("toxic_mentions")
    clean = col("clean_mentions")
    toxic_rate = toxic / (toxic + clean)
    clean_term = coalesce(clean * log((1 - toxic_rate) / (1 - base_rate)), lit(0.0))
    return when(
        toxic_rate > base_rate, toxic * log(toxic_rate / base_rate) + clean_term
    ).otherwise(0.0)


def _fit_log_odds(
    token_counts: Mapping[str, tuple[int, int]], totals: tuple[int, int]
) -> ToxicityModel:
    """Estimate each token's log-odds from its posterior class frequencies, given (clean, toxic) occurrence counts.

    Uses the informative prior of Monroe, Colaresi and Quinn, *Fightin' Words*, 2008. A word counts only toward its
    longest token in the vocabulary, so each token's counts are subtracted from its next shorter stem, or from the
    out-of-vocabulary bucket if it has none.
    """
    token_index = {token: i for i, token in enumerate(token_counts)}
    inclusive_counts = np.array([*token_counts.values(), totals], float)
    exclusive_counts = (
        inclusive_counts
        + _STEM_PRIOR_COUNT
        * inclusive_counts
        / inclusive_counts.sum(axis=1, keepdims=True)
    )
    for token, counts in token_counts.items():
        stems = (
            token[:length] for length in reversed(STEM_LENGTHS) if length < len(token)
        )
        exclusive_counts[
            next((token_index[stem] for stem in stems if stem in token_index), -1)
        ] -= counts

    posterior = (
        exclusive_counts
        + _PRIOR_SHARE * exclusive_counts.sum(axis=1, keepdims=True)
        + _PRIOR_FLOOR
    )
    clean, toxic = (posterior / posterior.sum(axis=0)).T
    *scores, oov_score = (
        np.rint(UNITS_PER_NAT * np.log(toxic / clean)).astype(int).tolist()
    )
    # A segment must start with a positive-scoring word, so the frequency of such words in toxic text bounds K.
    return ToxicityModel(
        dict(zip(token_counts, scores)),
        min(oov_score, -1),
        rise_rate=float(toxic[toxic > clean].sum()),
    )


def _calibrate(model: ToxicityModel, examples: DataFrame) -> ToxicityModel:
    """Calibrate the model by Platt scaling with smoothed targets, fitted on a histogram of log1p(``surprise``)."""
    binned = examples.select(
        F.round(log1p(model.assess()["surprise"]), 2).alias("level"), "toxic"
    )
    log_surprise, toxic, count = np.array(
        sorted(binned.groupBy("level", "toxic").count().collect()), float
    ).T
    target = np.where(toxic, 1 - 1 / (count @ toxic + 2), 1 / (count @ (1 - toxic) + 2))
    design = np.column_stack([np.ones_like(log_surprise), log_surprise])

    def loss(weights: np.ndarray) -> float:
        return count @ (np.logaddexp(0, design @ weights) - target * (design @ weights))

    # Newton's method with backtracking line search. The loss is convex and has a finite minimizer.
    weights, step = np.zeros(2), np.ones(2)
    while np.abs(step).max() > 1e-9:
        probability = 0.5 + 0.5 * np.tanh(design @ weights / 2)
        hessian = design.T @ (
            design * (count * probability * (1 - probability))[:, None]
        )
        step = np.linalg.lstsq(hessian, design.T @ (count * (target - probability)))[0]
        while np.abs(step).max() > 1e-9 and loss(weights + step) >= loss(weights):
            step /= 2
        weights += step
    return replace(model, intercept=float(weights[0]), slope=float(weights[1]))
