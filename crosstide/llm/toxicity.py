"""Toxic passage detection using maximum-scoring segment search.

Each word is scored by the log-odds of its token in toxic versus clean documents, so ordinary words get a small negative
score and words that indicate toxicity get a large positive one. A linear scan finds all maximal segments of a text.
Extreme-value statistics identify the segments that are unlikely to occur by chance in a clean text of the same length,
and combine the segments into one score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_type

from crosstide.llm.batches import flatten_to_bytes, split_at_offsets, slices_by_size
from crosstide.llm.segments import Segment, find_maximal_segments, surprise
from crosstide.llm.text import null_to_empty

# A token is either a full word followed by WORD_END_MARKER, or a stem: a prefix with one of these lengths.
STEM_LENGTHS = (4, 5, 6)
WORD_END_MARKER = " "
# Scores are integers in thousandths of a nat, so that sums don't depend on how texts are batched.
UNITS_PER_NAT = 1000
MAX_BATCH_BYTES = 8 << 20

_IS_WORD_BYTE = np.array([code > 127 or chr(code).isalnum() for code in range(256)])
_PASSAGE_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "end": pa.int32(),
        "log_odds": pa.float64(),
        "expected": pa.float64(),
    }
)
_ASSESSMENT_TYPE = pa.struct(
    {
        "score": pa.float64(),
        "surprise": pa.float64(),
        "passages": pa.list_(_PASSAGE_TYPE),
    }
)


@dataclass(frozen=True)
class ToxicityModel:
    """Model parameters fitted by :func:`crosstide.llm.toxicity_fit.fit_toxicity`.

    A word's score is that of its longest token in ``log_odds``, defaulting to ``other_log_odds``. ``rise_rate`` is the
    constant K of the extreme-value distribution, whose scale is 1 for log-odds. A passage is significant if its
    E-value (the expected number of passages scoring at least as high in a clean text) is at most ``max_expected``.
    ``slope`` and ``intercept`` calibrate a text's surprise into a probability.
    """

    log_odds: Mapping[str, int] = field(default_factory=dict)
    other_log_odds: int = -1
    rise_rate: float = 1.0
    slope: float = 0.0
    intercept: float = -1.0
    max_expected: float = 0.05

    def assess(self, text: Column | str = "text") -> Column:
        """Return a struct with the full text's ``score`` from 0 to 1, its ``surprise`` and its significant ``passages``.

        Each passage has ``start`` and exclusive ``end`` offsets in code points, its ``log_odds``, and its E-value as
        ``expected``. A null or empty text has no passages and gets the model's lowest score.
        """

        def assess_batch(texts: pa.Array) -> pa.Array:
            assessments = [
                result
                for row_slice in slices_by_size(texts, MAX_BATCH_BYTES)
                for result in self._assess(texts[row_slice])
            ]
            return pa.array(assessments, _ASSESSMENT_TYPE)

        return arrow_udf(assess_batch, from_arrow_type(_ASSESSMENT_TYPE))(
            to_valid_utf8(text)
        )

    def _assess(self, texts: pa.Array) -> Iterator[dict]:
        words = split_words(texts)
        scores = self._scores(words.spellings)[words.spelling]
        prefix_sums = np.cumsum(scores)
        positive_idx = np.flatnonzero(scores > 0)
        seed_segments = np.column_stack(
            [
                positive_idx,
                positive_idx + 1,
                prefix_sums[positive_idx] - scores[positive_idx],
                prefix_sums[positive_idx],
            ]
        )
        seed_bounds = np.searchsorted(positive_idx, words.text_bounds).tolist()
        data, text_offsets = flatten_to_bytes(texts)
        continuation_offsets = np.flatnonzero(data >> 6 == 0b10)

        for i, num_words in enumerate(np.diff(words.text_bounds).tolist()):
            normalized_scores, passages = [], []
            for segment in find_maximal_segments(
                map(
                    Segment._make,
                    seed_segments[seed_bounds[i] : seed_bounds[i + 1]].tolist(),
                )
            ):
                log_odds = (segment.high - segment.low) / UNITS_PER_NAT
                normalized_scores.append(
                    log_odds - math.log1p(self.rise_rate * num_words)
                )
                if (e_value := math.exp(-normalized_scores[-1])) <= self.max_expected:
                    offsets = np.array(
                        [
                            text_offsets[i],
                            words.starts[segment.start],
                            words.ends[segment.end - 1],
                        ]
                    )
                    text_start, start, end = (
                        offsets - np.searchsorted(continuation_offsets, offsets)
                    ).tolist()
                    passages.append(
                        (start - text_start, end - text_start, log_odds, e_value)
                    )
            text_surprise = surprise(normalized_scores)
            score = 0.5 + 0.5 * math.tanh(
                (self.intercept + self.slope * math.log1p(text_surprise)) / 2
            )
            yield {"score": score, "surprise": text_surprise, "passages": passages}

    def _scores(self, words: pa.Array) -> np.ndarray:
        vocab = pa.array(list(self.log_odds), pa.large_string())
        vocab_indices = [
            pc.index_in(tokens, vocab) for tokens in reversed(extract_tokens(words))
        ]
        longest_match = pc.coalesce(*vocab_indices).fill_null(len(vocab)).to_numpy()
        return np.array([*self.log_odds.values(), self.other_log_odds])[longest_match]


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and the fields of :meth:`ToxicityModel.assess`.

    Rows are scored independently on their text, without a shuffle, so ids may be null or duplicated. Empty input
    yields empty output.
    """
    return docs.select("doc_id", model.assess().alias("result")).select(
        "doc_id", "result.*"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs`` that score below the threshold, unchanged."""
    return docs.where(model.assess()["score"] < threshold)


class WordBatch(NamedTuple):
    """The flattened words of a batch of texts: their byte offsets and their dictionary-encoded normalized forms."""

    starts: np.ndarray
    ends: np.ndarray
    spelling: np.ndarray
    spellings: pa.Array
    text_bounds: np.ndarray


def to_valid_utf8(text: Column | str) -> Column:
    """Convert text to non-null, valid UTF-8, as required by :func:`split_words`."""
    return make_valid_utf8(null_to_empty(text))


def split_words(texts: pa.Array) -> WordBatch:
    """Split texts on non-alphanumeric ASCII characters, then lowercase words and strip any remaining punctuation."""
    data, text_offsets = flatten_to_bytes(texts)
    in_word = _IS_WORD_BYTE[data]
    is_split_point = np.zeros(len(data) + 1, bool)
    is_split_point[1:-1] = in_word[1:] != in_word[:-1]
    is_split_point[text_offsets] = True
    split_points = np.flatnonzero(is_split_point)
    is_word = in_word[split_points[:-1]]
    starts = split_points[:-1][is_word]
    ends = split_points[1:][is_word]

    encoded = split_at_offsets(data, split_points).filter(is_word).dictionary_encode()
    normalized_words = pc.replace_substring_regex(
        pc.utf8_lower(encoded.dictionary.cast(pa.large_string())), r"[\pP\pZ]", ""
    )
    return WordBatch(
        starts,
        ends,
        encoded.indices.to_numpy(),
        normalized_words,
        np.searchsorted(starts, text_offsets),
    )


def extract_tokens(words: pa.Array) -> list[pa.Array]:
    """Return each word's tokens, shortest first: its stems (null if the word is too short), then the full word."""
    lengths = pc.utf8_length(words)
    stems = [
        pc.if_else(
            pc.greater_equal(lengths, length),
            pc.utf8_slice_codeunits(words, 0, length),
            None,
        )
        for length in STEM_LENGTHS
    ]
    end_marker, separator = (
        pa.scalar(text, pa.large_string()) for text in (WORD_END_MARKER, "")
    )
    return [*stems, pc.binary_join_element_wise(words, end_marker, separator)]
