"""Prefix-filter signatures for a Jaccard join, extended to token combinations.

All sets use the same global token order, rarest first. Class 1 tokens are signatures on their own.
Class k tokens are hash-partitioned into groups, and any k from one group form a signature (Wang,
Xiao, Qin, Wang, Zhang and Ishikawa, 2016, "Local Similarity Search for Unstructured Text").

Two sets with no common signature share at most k - 1 tokens per group, so each token that
completes a signature lowers the upper bound on their overlap by one. The prefix is extended until
that bound is too low to meet the threshold, which guarantees that similar sets share a signature.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from samefirm.functions.ragged import Ragged, spans
from samefirm.llm.words import mix, is_run_start


class Signatures(NamedTuple):
    """Signature values with the row indices (``rows``) of their sets.

    ``reach`` is the maximum size of a set that can still be similar if it shares no earlier signature.
    """

    rows: np.ndarray
    values: np.ndarray
    reach: np.ndarray


def generate_prefix_signatures(
    tokens: Ragged,
    classes: np.ndarray,
    sizes: np.ndarray,
    threshold: Fraction,
    n_classes: int,
) -> Iterator[Signatures]:
    """Yield signatures for sets of the given ``sizes`` from their sorted ``tokens`` and token classes.

    Tokens unique to one set sort first and are omitted from ``tokens``.

    The group count scales with the set size, rounded down to a power of two, which keeps the
    signature count linear. A pair is matched using the smaller set's grouping, so signatures are
    also generated for each lower power of two that a similar set's size can round to. The group
    count is low enough that a similar pair's overlap always forms a signature; the smallest sets
    use single tokens.
    """
    slack_per_group = max(1, math.comb(n_classes, 2))
    size_exponents = np.frexp(sizes)[1] - 1
    min_sizes = -(-sizes * threshold.numerator // threshold.denominator)
    max_steps = size_exponents - (np.frexp(min_sizes)[1] - 1)
    for step in range(max_steps.max(initial=-1) + 1):
        rows = np.flatnonzero(max_steps >= step)
        min_overlaps = float(threshold) * 2.0 ** (size_exponents[rows] - step)
        n_groups = (min_overlaps / (2 * slack_per_group)).astype(np.uint64)
        indices, lengths = tokens.locate(rows)
        sets = Ragged.from_lengths(lengths, tokens.items[indices])
        # Rare tokens sort first and are not grouped, so step 0 already covers their signatures.
        is_eligible = classes[indices] > (1 if step else 0)
        for batch in _generate_signatures(
            sets, classes[indices], is_eligible, sizes[rows], n_groups, threshold
        ):
            yield batch._replace(rows=rows[batch.rows])


def _generate_signatures(
    sets: Ragged,
    classes: np.ndarray,
    is_eligible: np.ndarray,
    sizes: np.ndarray,
    n_groups: np.ndarray,
    threshold: Fraction,
) -> Iterator[Signatures]:
    """Yield signatures whose last token is marked in ``is_eligible``, using one group count per set."""
    rows, tokens = sets.row_of_item(), sets.items
    widths = np.where(n_groups[rows] > 0, classes, 1)
    groups = (tokens % np.maximum(n_groups, 1)[rows]).astype(np.int64) * (widths > 1)
    group_keys = (rows * (int(widths.max()) + 1) + widths) * (
        int(n_groups.max()) + 1
    ) + groups
    order = np.argsort(group_keys, kind="stable")
    positions = np.arange(len(tokens))
    rank_in_group = positions - np.maximum.accumulate(
        positions * is_run_start(group_keys[order])
    )

    ends_signature = np.empty(len(tokens), bool)
    ends_signature[order] = rank_in_group >= widths[order] - 1
    n_mismatches = ends_signature.cumsum() - ends_signature
    max_overlap = sets.lengths[rows] - (n_mismatches - n_mismatches[sets.offsets[rows]])
    numerator, denominator = threshold.as_integer_ratio()
    in_prefix = ends_signature & (max_overlap * denominator >= sizes[rows] * numerator)
    max_match_size = max_overlap * (denominator + numerator) // numerator - sizes[rows]

    cursors = np.flatnonzero((in_prefix & is_eligible)[order])
    end_indices = order[cursors]
    values, n_chosen = tokens[end_indices], 1
    while len(end_indices):
        done = widths[end_indices] == n_chosen
        yield Signatures(
            rows[end_indices[done]], values[done], max_match_size[end_indices[done]]
        )
        n_choices = rank_in_group[cursors] * ~done
        end_indices = np.repeat(end_indices, n_choices)
        cursors = spans(cursors - n_choices, n_choices)
        values = np.repeat(mix(values), n_choices) + tokens[order[cursors]]
        n_chosen = n_chosen + 1
