"""Prefix-filter signatures: token combinations that two similar sets must share (Wang et al., SIGMOD 2016).

All sets sort their tokens in the same global order, rarest first. Tokens are classified by frequency: rare tokens are
signatures on their own, more frequent ones are combined in pairs, and the most frequent in triples. Each class is
partitioned into hash groups, and tokens combine only within a group, keeping the signature count linear in set size.

A candidate that shares no signature can contain at most k - 1 tokens of a group with k-token signatures, so each
further token in that group implies one miss. The prefix is extended until it implies more misses than the threshold
allows.
"""

from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np

# A token with document frequency `count` has level ceil(log2(count)). The pair and triple classes start at these levels.
_CLASS_LEVELS = (5, 9)
_MAX_UNPROVEN_PER_GROUP = sum(range(len(_CLASS_LEVELS) + 1))
_HASH_MASK = (1 << 63) - 1


def frequency_levels(counts: np.ndarray) -> np.ndarray:
    """Convert document frequencies to levels. Level 0 means the token occurs in only one document."""
    return np.frexp(counts - 1)[1].astype(np.uint8)


def allowed_misses(size: int | np.ndarray, threshold: Fraction) -> int | np.ndarray:
    """Return how many of a set's tokens a candidate can lack and still meet the Jaccard threshold."""
    return size * (threshold.denominator - threshold.numerator) // threshold.denominator


def signatures(
    tokens: np.ndarray, levels: np.ndarray, size: int, threshold: Fraction
) -> dict[int, int]:
    """Map each signature of a set to the maximum overlap with a candidate that shares no earlier signature.

    `size` is the full set size. `tokens` holds only the tokens that also occur in other documents, sorted by level and
    hash. The number of hash groups depends on the size of the smaller set in a pair, so signatures are generated for
    every size band that a smaller candidate could fall in.
    """
    max_misses = allowed_misses(size, threshold)
    arities = np.searchsorted(_CLASS_LEVELS, levels, side="right") + 1
    size_bands = range((size - max_misses).bit_length(), size.bit_length() + 1)
    overlap_bounds: dict[int, int] = {}
    for group_count in {
        _group_count(1 << (band - 1), threshold) for band in size_bands
    }:
        groups = defaultdict(list)
        max_overlap = len(tokens)
        for token, arity in zip(tokens.tolist(), arities.tolist(), strict=True):
            if max_overlap < size - max_misses:
                break
            arity = arity if group_count else 1
            group_tokens = groups[arity, token % group_count] if arity > 1 else []
            for other_tokens in combinations(group_tokens, arity - 1):
                signature = sum(other_tokens, token) & _HASH_MASK
                overlap_bounds[signature] = max(
                    max_overlap, overlap_bounds.get(signature, 0)
                )
            group_tokens.append(token)
            max_overlap -= len(group_tokens) >= arity
    return overlap_bounds


def _group_count(min_size: int, threshold: Fraction) -> int:
    """Return the number of hash groups, or 0 to use single-token signatures only.

    Uses about one group per allowed miss, capped so that every set can complete its prefix.
    """
    max_misses = allowed_misses(min_size, threshold)
    return min(
        max(max_misses, 1), (min_size - max_misses - 1) // _MAX_UNPROVEN_PER_GROUP
    )
