"""Phrase and proximity matching on sorted arrays of distinct positions.

Each operation uses a hash set intersection or a single sort. None compares all pairs of positions,
so the cost scales with document length even when a query term occurs very often.

A clause's `members` are an array of structs with a term's `positions` in the document and its
`offsets` within the clause; a repeated term has several offsets.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from lexloom.functions.arrays import bind, inclusive_range


def _intersection(arrays: Column) -> Column:
    return bind(
        arrays,
        lambda bound: F.aggregate(
            bound, bound[0], lambda left, right: F.array_intersect(left, right)
        ),
    )


def _window_starts(
    positions: Column, width: Column | int, min_count: Column | int = 1
) -> Column:
    """Return the sorted starts of the windows of size `width` that contain at least `min_count` of `positions`."""

    def compute_starts(term_positions: Column) -> Column:
        def starts_for_position(pos: Column, i: Column) -> Column:
            last_required = F.get(term_positions, i + min_count - 1)
            min_start = F.greatest(
                last_required - width + 1, F.get(term_positions, i - 1) + 1, F.lit(0)
            )
            return inclusive_range(min_start, F.when(last_required.isNotNull(), pos))

        return F.flatten(F.transform(term_positions, starts_for_position))

    return bind(positions, compute_starts)


def phrase_starts(members: Column) -> Column:
    """Return the sorted start positions at which the clause matches as an exact phrase."""

    def candidate_starts(member: Column) -> Column:
        return F.transform(
            member.offsets,
            lambda offset: F.transform(member.positions, lambda pos: pos - offset),
        )

    return _intersection(F.flatten(F.transform(members, candidate_starts)))


def near_starts(members: Column, width: Column) -> Column:
    """Return the sorted starts of the windows that contain every term at least as often as the clause does."""
    return _intersection(
        F.transform(
            members, lambda m: _window_starts(m.positions, width, F.size(m.offsets))
        )
    )


def count_in_windows(positions: Column, starts: Column, width: Column) -> Column:
    """Count the `positions` that fall in at least one window. `starts` must be in ascending order."""

    def count_covered(term_positions: Column, window_starts: Column) -> Column:
        def covered_range(start: Column, i: Column) -> Column:
            max_offset = (
                F.least(
                    F.get(window_starts, i + 1) - 1,
                    F.try_element_at(term_positions, F.lit(-1)),
                )
                - start
            )
            return inclusive_range(start, start + F.least(max_offset, width - 1))

        return F.size(
            F.array_intersect(
                F.flatten(F.transform(window_starts, covered_range)), term_positions
            )
        )

    return bind(positions, starts, count_covered)


def assign_shared_position(members: Column, width: Column, max_position: int) -> Column:
    """Assign `max_position`, which all terms beyond the index's position limit share, to at most one member.

    Every term in a proximity match needs a distinct position. The shared position is assigned to the
    first member that would otherwise have too few occurrences in the final window.
    """

    def needs_shared_position(member: Column) -> Column:
        in_window = F.filter(
            member.positions,
            lambda pos: (pos < max_position) & (max_position - pos < width),
        )
        return F.size(in_window) < F.size(member.offsets)

    def filter_positions(member: Column, owner: Column) -> Column:
        is_owner = member.offsets.eqNullSafe(owner.offsets)
        return member.withField(
            "positions",
            F.filter(member.positions, lambda pos: (pos < max_position) | is_owner),
        )

    first_candidate = F.get(F.filter(members, needs_shared_position), 0)
    return bind(
        first_candidate,
        lambda owner: F.transform(
            members, lambda member: filter_positions(member, owner)
        ),
    )


def ordered_count(
    first: Column, second: Column, width: int, doc_length: Column
) -> Column:
    """Count occurrences of the first term that start a full window in which the second term follows."""
    candidate_starts = _window_starts(
        F.transform(second, lambda pos: pos - 1), width - 1
    )
    return F.size(
        F.array_intersect(
            F.filter(first, lambda pos: pos + width <= doc_length), candidate_starts
        )
    )


def window_count(
    term_positions: Sequence[Column], width: int, doc_length: Column
) -> Column:
    """Count the sliding windows that contain all terms; a document shorter than `width` is a single window."""
    starts = reduce(
        F.array_intersect,
        (_window_starts(positions, width) for positions in term_positions),
    )
    return F.size(
        F.filter(starts, lambda start: (start == 0) | (start + width <= doc_length))
    )


def min_distance(first: Column, second: Column) -> Column:
    """Return the minimum distance between a position of one term and a position of the other."""
    # The lowest bit identifies the term after the merge; the closest pair is then adjacent.
    merged = F.sort_array(
        F.concat(
            F.transform(first, lambda pos: pos * 2),
            F.transform(second, lambda pos: pos * 2 + 1),
        )
    )

    def gap_to_next(encoded: Column, value: Column, i: Column) -> Column:
        next_value = F.get(encoded, i + 1)
        return F.when(
            (next_value - value) % 2 == 1,
            F.shiftright(next_value, 1) - F.shiftright(value, 1),
        )

    return bind(
        merged,
        lambda encoded: F.array_min(
            F.transform(encoded, lambda value, i: gap_to_next(encoded, value, i))
        ),
    )
