"""Banded edit distances as Spark SQL expressions: bit-parallel (Myers, 1999; Hyyrö, 2003) and diagonal transition."""

from collections.abc import Callable
from functools import partial, reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from hazecast.llm.relational import let

# The band of 2 * limit + 1 diagonals, plus a carry bit, must fit into an int.
MAX_LIMIT = 14

_CHAR_BYTES = 4


def banded_distance(left: Column, right: Column, limit: int) -> Column:
    """Return the Levenshtein distance in code points, or `limit + 1` if it exceeds `limit` or either string is null."""
    if not 0 <= limit <= MAX_LIMIT:
        raise ValueError(f"limit must be from 0 to {MAX_LIMIT}")

    def compute_distance(trimmed: Column) -> Column:
        # Appending the same sentinel keeps both arrays non-empty without changing the distance.
        chars = F.transform(
            trimmed, lambda text: F.split(F.concat(text, F.lit(".")), "")
        )
        return let(chars, lambda pair: _scan_band(pair[0], pair[1], limit))

    return F.when(
        F.abs(F.length(left) - F.length(right)) <= limit,
        measure_without_common_affixes(left, right, compute_distance),
    ).otherwise(limit + 1)


def diagonal_distance(left: Column, right: Column, limit: Column) -> Column:
    """Return the Levenshtein distance in code points, or -1 if it exceeds `limit` or either string is null.

    Each additional edit extends every diagonal in the band as far as the strings match (Ukkonen, 1985). Matching runs
    are skipped by binary search, so runtime grows very slowly with string length.
    """
    # A fixed-width encoding lets Spark access a character without scanning the preceding ones.
    texts = F.encode(left, "UTF-32").alias("rows"), F.encode(right, "UTF-32").alias(
        "columns"
    )
    steps = F.transform(
        _bisection_steps(F.octet_length(left)), lambda step: _CHAR_BYTES * step
    ).alias("steps")
    pair = F.struct(
        *texts,
        steps,
        (F.length(right) - F.length(left)).alias("goal"),
        limit.alias("limit"),
    )
    return let(
        pair,
        lambda pair: F.when(
            F.abs(pair.goal) <= pair.limit, _extend_diagonals(pair)
        ).otherwise(-1),
    )


def measure_without_common_affixes(
    left: Column, right: Column, distance_fn: Callable[[Column], Column]
) -> Column:
    """Strip the common prefix and suffix, which preserves edit distance, then apply `distance_fn` to an array of both.

    The strings are trimmed as bytes, because Spark can only locate a character by scanning all the preceding ones.
    """
    pair = F.array(left, right).cast("array<binary>")
    for from_end in (False, True):
        pair = let(pair, partial(_strip_common_affix, from_end=from_end))
    return let(pair.cast("array<string>"), distance_fn)


def _strip_common_affix(pair: Column, from_end: bool) -> Column:
    """Strip the common prefix or suffix of two UTF-8 texts using binary search, respecting character boundaries."""
    texts = pair[0], pair[1]
    min_length = F.least(*map(F.length, texts))

    def slice_bytes(text: Column, offset: Column, length: Column) -> Column:
        return F.substring(text, -offset - length if from_end else offset + 1, length)

    def extend_match(matched: Column, step: Column) -> Column:
        left, right = (slice_bytes(text, matched, step) for text in texts)
        return F.when(
            (left == right) & (matched + step <= min_length), matched + step
        ).otherwise(matched)

    def align_to_char_boundary(affix_len: Column) -> Column:
        def splits_char(num_bytes: Column) -> Column:
            next_byte = F.substring(
                texts[0], -num_bytes if from_end else num_bytes + 1, 1
            )
            return next_byte.between(F.lit(b"\x80"), F.lit(b"\xbf"))

        return F.coalesce(
            *(F.when(~splits_char(affix_len - i), affix_len - i) for i in range(3)),
            affix_len - 3,
        )

    def drop_affix(affix_len: Column) -> Column:
        return F.array(
            *(
                slice_bytes(text, affix_len, F.length(text) - affix_len)
                for text in texts
            )
        )

    return let(
        F.aggregate(
            _bisection_steps(min_length), F.lit(0), extend_match, align_to_char_boundary
        ),
        drop_affix,
    )


def _bisection_steps(max_value: Column) -> Column:
    """Return the descending powers of two needed to sum to any number from 0 to `max_value`."""
    powers = F.expr(f"array({', '.join(str(1 << bit) for bit in range(30, -1, -1))})")
    return F.slice(powers, -F.length(F.bin(max_value)), 31)


def _extend_diagonals(pair: Column) -> Column:
    """Run the diagonal search. `ends` holds the furthest byte of `rows` on each diagonal that can still reach `goal`."""
    num_bytes = F.length(pair.rows)

    def skip_matching_chars(start: Column, diagonal: Column) -> Column:
        def matches_at(pos: Column, length: Column | int) -> Column:
            return F.substring(pair.rows, pos, length) == F.substring(
                pair.columns, pos + _CHAR_BYTES * diagonal, length
            )

        def extend_match(pos: Column, step: Column) -> Column:
            return F.when(matches_at(pos, step), pos + step).otherwise(pos)

        fast_path = F.when(~matches_at(start, _CHAR_BYTES), start).when(
            ~matches_at(start, 2 * _CHAR_BYTES), start + _CHAR_BYTES
        )
        return fast_path.otherwise(F.aggregate(pair.steps, start, extend_match))

    def make_state(edits: Column, min_diag: Column, ends: Column) -> Column:
        return F.struct(
            edits.alias("edits"), min_diag.alias("lowest"), ends.alias("ends")
        )

    def is_complete(state: Column) -> Column:
        return F.get(state.ends, pair.goal - state.lowest) > num_bytes

    def update_state(state: Column, edits: Column) -> Column:
        def apply_best_edit(idx: Column) -> Column:
            substitute_or_delete = (
                F.greatest(F.get(state.ends, idx), F.get(state.ends, idx + 1))
                + _CHAR_BYTES
            )
            return F.greatest(F.get(state.ends, idx - 1), substitute_or_delete)

        def advance(min_diag: Column) -> Column:
            max_diag = F.least(edits, pair.goal + pair.limit - edits)
            starts = F.transform(
                F.sequence(min_diag - state.lowest, max_diag - state.lowest),
                apply_best_edit,
            )
            return make_state(
                edits,
                min_diag,
                F.transform(
                    starts,
                    lambda start, idx: skip_matching_chars(start, min_diag + idx),
                ),
            )

        return F.when(is_complete(state), state).otherwise(
            let(F.greatest(-edits, pair.goal - pair.limit + edits), advance)
        )

    initial_state = make_state(F.lit(-1), F.lit(0), F.lit([1 - _CHAR_BYTES]))
    edit_counts = F.sequence(F.lit(0), pair.limit)
    return F.aggregate(
        edit_counts,
        initial_state,
        update_state,
        lambda state: F.when(is_complete(state), state.edits).otherwise(-1),
    )


def _scan_band(rows: Column, columns: Column, limit: int) -> Column:
    """Compute the bit-parallel edit distance by sliding the band down the diagonal, one column at a time.

    Bit `b` of `up` and `down` marks a positive or negative vertical delta, respectively, on diagonal `b - limit`.
    `score` tracks the diagonal that ends in the last cell. It never decreases, so updates stop once it exceeds `limit`.
    """
    band_mask = (1 << (2 * limit + 1)) - 1
    upper_band_mask = (1 << limit) - 1
    length_diff = F.size(rows) - F.size(columns)

    def make_state(up: Column, down: Column, score: Column) -> Column:
        return F.struct(up.alias("up"), down.alias("down"), score.alias("score"))

    def bitwise_nor(left: Column, right: Column) -> Column:
        return left.bitwiseOR(right).bitwiseXOR(band_mask)

    def update_state(state: Column, col_idx: Column) -> Column:
        def find_zero_deltas(match_mask: Column) -> Column:
            carry_bits = (match_mask.bitwiseAND(state.up) + state.up).bitwiseXOR(
                state.up
            )
            return (
                carry_bits.bitwiseOR(match_mask)
                .bitwiseOR(state.down)
                .bitwiseAND(band_mask)
            )

        def advance(diag_zero: Column) -> Column:
            horiz_pos = state.down.bitwiseOR(bitwise_nor(diag_zero, state.up))
            horiz_neg = diag_zero.bitwiseAND(state.up)
            shifted = F.shiftright(diag_zero, 1)
            score = state.score + 1 - F.bit_get(diag_zero, limit + length_diff)
            return make_state(
                horiz_neg.bitwiseOR(bitwise_nor(shifted, horiz_pos)),
                shifted.bitwiseAND(horiz_pos),
                score,
            )

        match_mask = reduce(
            add,
            (
                F.when(
                    F.get(rows, col_idx + (bit - limit)) == columns[col_idx], 1 << bit
                ).otherwise(0)
                for bit in range(2 * limit + 1)
            ),
        )
        return F.when(state.score > limit, state).otherwise(
            let(let(match_mask, find_zero_deltas), advance)
        )

    initial_state = make_state(
        F.lit(band_mask - upper_band_mask), F.lit(upper_band_mask), F.abs(length_diff)
    )
    return F.aggregate(
        F.sequence(F.lit(0), F.size(columns) - 1), initial_state, update_state
    ).score
