"""Token-combination prefixes (Wang et al., "Local Similarity Search for Unstructured Text", 2016).

The tokens of a set are sorted by ascending frequency and grouped into frequency classes. A rare
token is a signature on its own; frequent tokens only form signatures as pairs or triples, which are
far more selective. Another set can then share one or two of them without sharing a signature, so
the prefix is extended until a set with no common signature cannot reach the required overlap.

To keep the number of combinations proportional to the prefix length, each class is split into hash
partitions (lanes), and tokens are only combined within a partition. The number of partitions
doubles with the size of the set.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import count
from typing import NamedTuple

import numpy as np

from bugmart.llm.batches import combine, offsets, positions_in_runs, run_offsets

# Set frequencies at which tokens are indexed as pairs and as triples, each mapped to its minimum
# similarity threshold. Below it, prefixes are so long that the combinations would outnumber the
# candidates they prune.
CLASS_FREQUENCIES = {32: 0.5, 1024: 0.7}

_NAME_BITS = 56
_LEVELS_PER_DOUBLING = 3
# Each partition can miss at most three shared tokens: one in the pair class, two in the triple class.
_SHARED_PER_LANE = 6


class SignatureBatch(NamedTuple):
    """Signature index entries for a batch of sets."""

    owners: np.ndarray  # index of the set
    values: np.ndarray  # hash of the token combination
    reaches: (
        np.ndarray
    )  # upper bound on the overlap if this is the first common signature


def rank_tokens(token_ids: np.ndarray, frequencies: np.ndarray) -> np.ndarray:
    """Encode ``token_ids`` as integers that sort from rare to frequent."""
    frequency_levels = np.minimum(
        _LEVELS_PER_DOUBLING * np.log2(frequencies), 127
    ).astype(np.int64)
    return (frequency_levels << _NAME_BITS) | (token_ids & ((1 << _NAME_BITS) - 1))


def generate_signatures(
    set_ids: np.ndarray, tokens: np.ndarray, set_sizes: np.ndarray, threshold: Fraction
) -> Iterator[SignatureBatch]:
    """Yield signatures such that any two sets with Jaccard similarity >= ``threshold`` share one.

    ``tokens`` is the ``rank_tokens`` output for the sets in ``set_ids``, excluding tokens unique to
    one set; ``set_sizes`` includes them. Two sets are matched using the partitioning of the smaller
    one, so each set is indexed for every partition count that a smaller similar set can have.
    """
    min_overlap = _ceil_fraction(set_sizes, threshold)
    max_overlap = np.bincount(set_ids, minlength=len(set_sizes))
    eligible = np.flatnonzero((max_overlap >= min_overlap)[set_ids])
    order = eligible[np.lexsort((tokens[eligible], set_ids[eligible]))]
    set_ids, tokens = set_ids[order], tokens[order]
    max_scales = _partition_scale(min_overlap)
    min_scales = _partition_scale(_ceil_fraction(min_overlap, threshold))
    frequencies = [
        frequency
        for frequency, min_threshold in CLASS_FREQUENCIES.items()
        if threshold >= min_threshold
    ]
    class_starts = rank_tokens(np.int64(0), np.array(frequencies))
    widths = 1 + np.searchsorted(class_starts, tokens, side="right")
    for halvings in count():
        scales = max_scales - halvings
        mask = (scales >= min_scales)[set_ids]
        if not mask.any():
            return
        num_partitions = (1 << scales[set_ids[mask]]) >> 1
        yield from _partition_signatures(
            set_ids[mask],
            tokens[mask],
            widths[mask],
            num_partitions,
            max_overlap,
            min_overlap,
        )


def _partition_signatures(
    set_ids: np.ndarray,
    tokens: np.ndarray,
    widths: np.ndarray,
    num_partitions: np.ndarray,
    max_overlap: np.ndarray,
    min_overlap: np.ndarray,
) -> Iterator[SignatureBatch]:
    """Yield signatures for one partition count per set. A count of 0 gives single-token signatures."""
    widths = np.where(num_partitions > 0, widths, 1)
    group_keys = tokens % np.maximum(num_partitions, 1) * widths.max() + widths
    order = np.lexsort((group_keys, set_ids))
    rank_in_group = np.empty_like(order)
    rank_in_group[order] = positions_in_runs(
        np.diff(run_offsets(set_ids[order], group_keys[order]))
    )

    # Each token that completes a signature lowers the overlap bound by one, unless one is shared.
    completes_signature = rank_in_group >= widths - 1
    min_unshared = offsets(completes_signature)[:-1]
    overlap_bounds = (
        max_overlap[set_ids]
        - min_unshared
        + min_unshared[np.searchsorted(set_ids, set_ids)]
    )
    in_prefix = (completes_signature & (overlap_bounds >= min_overlap[set_ids]))[order]

    grouped_tokens = tokens[order]
    for width in range(1, widths.max() + 1):
        ends = np.flatnonzero(in_prefix & (widths[order] == width))
        hashes = combine(grouped_tokens[ends], num_partitions[order[ends]])
        choices = rank_in_group[order[ends]]
        for _ in range(width - 1):
            ends = np.repeat(ends, choices)
            hashes = np.repeat(hashes, choices)
            choices = positions_in_runs(choices)
            hashes = combine(
                hashes, grouped_tokens[ends - rank_in_group[order[ends]] + choices]
            )
        yield SignatureBatch(
            set_ids[order[ends]], hashes.view(np.int64), overlap_bounds[order[ends]]
        )


def _ceil_fraction(sizes: np.ndarray, fraction: Fraction) -> np.ndarray:
    return -(-sizes * fraction.numerator // fraction.denominator)


def _partition_scale(min_overlap: np.ndarray) -> np.ndarray:
    """Return 0 for no partitions, otherwise ``1 + log2(num_partitions)``."""
    return np.frexp(min_overlap // _SHARED_PER_LANE)[1].astype(np.int64)
