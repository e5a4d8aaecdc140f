"""Document fingerprints by consistent weighted sampling.

A text is its bag of words: every distinct word weighs as often as it occurs.
For each of 128 samples every word draws two gamma variables and one uniform
variable that depend only on the word and the sample, and the word with the
smallest transformed value is kept, together with the level of its weight. Two
texts keep the same word and level as often as their generalised Jaccard
likeness: the sum of the smaller weights over the sum of the larger ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .words import text_slices, word_hashes

SAMPLES = 128

# The high half of a word's hash for a sample chooses one of 65,536 drawn triples. They are sorted by the value of a
# word that occurs once (its level is 0), so among such words the smallest hash has the smallest value.
_RANDOM = np.random.default_rng(11)
_R = _RANDOM.gamma(2, 1, 1 << 16).astype(np.float32)
_LOG_C = np.log(_RANDOM.gamma(2, 1, 1 << 16)).astype(np.float32)
_BETA = _RANDOM.random(1 << 16, np.float32)
_ORDER = np.argsort(_LOG_C + _R * _BETA - _R, kind="stable")
_R, _LOG_C, _BETA = _R[_ORDER], _LOG_C[_ORDER], _BETA[_ORDER]
_SINGLE = _LOG_C + _R * _BETA - _R
_FLIP = _RANDOM.integers(0, 2**32, (SAMPLES, 1), np.uint32)
_TIMES = _RANDOM.integers(0, 2**32, (SAMPLES, 1), np.uint32) | np.uint32(1)

_ROWS = np.arange(SAMPLES)


def sample_words(words: np.ndarray) -> np.ndarray:
    """The 16-bit samples of one text, given the hashes of all its words; all 0 without words."""
    if not len(words):
        return np.zeros(SAMPLES, np.uint16)
    terms, weights = np.unique(words, return_counts=True)
    order = np.argsort(weights > 1, kind="stable")
    terms, weights = terms[order], weights[order]
    once = int((weights == 1).sum())
    least = np.full(SAMPLES, np.inf, np.float32)
    kept = np.zeros(SAMPLES, np.uint64)
    for start in [*range(0, once, 1024), *range(once, len(terms), 1024)]:
        part = terms[start:min(start + 1024, once if start < once else len(terms))]
        drawn = (part.astype(np.uint32) ^ _FLIP) * _TIMES
        if start < once:
            at = drawn.argmin(1)
            lowest = _SINGLE[drawn[_ROWS, at] >> np.uint32(16)]
            sample = part[at] >> np.uint64(16)
        else:
            choice = drawn >> np.uint32(16)
            r, beta = _R[choice], _BETA[choice]
            level = np.floor(np.log(weights[start:start + len(part)].astype(np.float32)) / r + beta)
            value = _LOG_C[choice] - r * (level - beta) - r
            at = value.argmin(1)
            lowest = value[_ROWS, at]
            sample = (part[at] >> np.uint64(16)) + level[_ROWS, at].astype(np.uint64) * np.uint64(40_503)
        better = lowest < least
        least[better], kept[better] = lowest[better], sample[better]
    return (kept & np.uint64(0xFFFF)).astype(np.uint16)


def add_fingerprints(texts: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Replace text columns by fingerprints: ``columns`` names the fingerprint of each text column.

    A fingerprint is a string of 4 hex digits for each sample. Words are split at
    spaces and line ends, and A-Z are lower-cased. Null and empty texts have the
    fingerprint of only zeros. Rows stay as they are otherwise, repeated ones too.
    """
    rest = [f for f in texts.schema if f.name not in columns]

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, next(iter(columns))):
            known: dict[bytes, str] = {}  # texts that stand in several columns or rows are sampled once
            signed = []
            for column in columns:
                words, at = word_hashes(batch.column(column))
                out = []
                for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
                    key = words[a:b].tobytes()
                    if key not in known:
                        known[key] = sample_words(words[a:b]).byteswap().tobytes().hex()
                    out.append(known[key])
                signed.append(pa.array(out, pa.string()))
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in rest), *signed],
                                             [*(f.name for f in rest), *columns.values()])

    kind = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rest), *(f"`{c}` string" for c in columns.values())])
    return texts.mapInArrow(sign, kind)


def likeness(a: str, b: str) -> Column:
    """The share of equal samples of two fingerprint columns (0 to 1)."""
    same = F.filter(F.sequence(F.lit(0), F.lit(SAMPLES - 1)),
                    lambda k: F.substring(a, k * 4 + 1, F.lit(4)) == F.substring(b, k * 4 + 1, F.lit(4)))
    return F.size(same) / F.lit(SAMPLES)
