"""Exact and near-duplicate line removal by edit distance, using only Spark SQL functions.

This is a partition-based similarity join (Li, Deng, Wang and Feng, 2011). A line whose length class allows k edits is
split into k + 1 segments, so a near-duplicate must contain one of them unchanged at nearly the same offset. Lines are
indexed by segment and length class, and probe that index with the substrings that could match. Candidate pairs from
small buckets are materialized without their text, so that each is verified once. Pairs from large buckets are never
materialized: a semi-join checks only whether an earlier near-duplicate exists, and prunes most candidates by comparing
character counts on either side of the shared segment.
"""

from contextvars import copy_context
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazecast.frames import union_all
from hazecast.llm.edit_distance import (
    MAX_LIMIT,
    banded_distance,
    diagonal_distance,
    measure_without_common_affixes,
)
from hazecast.llm.relational import (
    get_hot_key_salts,
    get_hot_key_counts,
    let,
    salted_join,
    settle,
    unique_column_name,
)
from hazecast.storage import scratch_scope

# A bucket with more lines than this is split further before its lines are compared.
CROWDED_LINES = 32
# Long lines in a large bucket are partitioned into tiles of about this size. Indexed lines are replicated to every tile.
TILE_LINES = 1_000
MAX_TILES = 64
CHARS_PER_EDIT = 20
SHORT_LINE_EDITS = 2
# Bucket entries are larger than the text, so they are built and compared in this many passes, each of which frees its
# shuffle files.
TURNS = 2

# A segment's key covers at least this many of its characters, and omits at most as many.
_KEY_CHARS = 16
# Character counts are packed into this many 64-bit words, each covering eight disjoint alphabets.
_TALLY_WORDS = 4
# One line in this many is sampled to detect hot buckets. This only mitigates skew and never affects the result.
_LINES_PER_PROBE = 100
_SALTS = 256
# A task holds its partition of a pass's index in memory, so use at least one task per this many lines.
_INDEX_TASK_LINES = 50_000
# Bit layout of an entry's `spot`, from the lowest bit: the indexed flag, the segment index, the number of characters
# from its key to the end of the line, and the number before its key.
_PART_BITS = MAX_LIMIT.bit_length()
_REST_BITS = 27
# Up to this length, Spark's built-in levenshtein is faster for a wide band. Its cost is quadratic in the length.
_COMPILED_CHARS = 320
# The diagonal algorithm copies both texts at four bytes per character, so it is only used up to this length.
_DIAGONAL_CHARS = 10_000
# Unrelated texts exhaust any edit budget within a prefix of this length.
_OPENING_CHARS = 32
# The edit budget for a pair of lines: in total, and on each side of their shared key.
_ALLOWED = "least(later.allowed, earlier.allowed)"
_SIDE_EDITS = {"left": "later.part", "right": f"({_ALLOWED} - later.part)"}


class _EditBudget(NamedTuple):
    """A line's edit distance threshold: one edit per `CHARS_PER_EDIT` characters, clamped to [`fewest`, `most`]."""

    fewest: int
    most: int

    def at(self, length: Column) -> Column:
        return F.least(
            F.greatest((length / CHARS_PER_EDIT).cast("int"), F.lit(self.fewest)),
            F.lit(self.most),
        )

    def class_width(self, length: Column) -> Column:
        """Return the width of the length class.

        Lengths are rounded down to three significant bits, in classes wide enough that a probe spans at most two.
        """
        bits = F.greatest(
            F.length(F.bin(length)) - 3, F.lit(max(2 * self.fewest - 1, 0).bit_length())
        )
        return F.call_function("shiftleft", F.lit(1), bits)

    def shortest_in_class(self, length: Column) -> Column:
        return length.bitwiseAND(-self.class_width(length))

    def longest_in_class(self, length: Column) -> Column:
        return length.bitwiseOR(self.class_width(length) - 1)

    def segment_width(self, length: Column) -> Column:
        return (
            self.shortest_in_class(length)
            / (self.at(self.longest_in_class(length)) + 1)
        ).cast("int")


def dedupe_lines(
    docs: DataFrame, max_edits: int | None = None, min_chars: int = 20
) -> DataFrame:
    """Deduplicate the lines in `text`, adding the counts `n_lines` (original), `n_exact` and `n_near` (removed).

    Lines are split on "\\n" and ordered by `doc_id`, then position. A line is removed if it duplicates an earlier one,
    even one that was itself removed. Near-duplicates must both have at least `min_chars` characters and be within the
    edit distance threshold: 5% of the shorter line, but at least 2 and at most 14. `max_edits` sets a fixed threshold
    for all lengths instead. Blank lines are always kept.

    A null text stays null and has no lines. Texts and lines are compared in full, regardless of length. Rows with a
    null id are ignored and pass through unchanged. Lines that tie on id and position don't remove each other, so
    duplicate rows all get the same result. Other columns are preserved unless they share a name with a count column.
    Empty input gives empty output.
    """
    joined, removals, text = _join_removals(docs, max_edits, min_chars)
    counts = {name: F.zeroifnull(removals[name]) for name in ("n_exact", "n_near")}
    n_lines = F.zeroifnull(F.array_size(F.split(docs["text"], "\n"))).cast("long")
    return joined.select(
        _columns_with_overrides(docs, text=text, n_lines=n_lines, **counts)
    )


def drop_repeated_lines(
    docs: DataFrame, max_edits: int | None = None, min_chars: int = 20
) -> DataFrame:
    """Deduplicate like `dedupe_lines`, but keep only the input columns and drop documents that become blank."""
    joined, removals, text = _join_removals(docs, max_edits, min_chars)
    unchanged_col = unique_column_name(docs, "untouched")
    deduped = joined.select(
        _columns_with_overrides(
            docs, text=text, **{unchanged_col: removals["line_nos"].isNull()}
        )
    )
    return deduped.where(F.col(unchanged_col) | _is_non_blank(F.col("text"))).drop(
        unchanged_col
    )


def _join_removals(
    docs: DataFrame, max_edits: int | None, min_chars: int
) -> tuple[DataFrame, DataFrame, Column]:
    """Return `docs` left-joined to their line removals, the removals, and an expression for the deduplicated text."""
    edits = (
        _EditBudget(SHORT_LINE_EDITS, MAX_LIMIT)
        if max_edits is None
        else _EditBudget(max_edits, max_edits)
    )
    if min_chars < 4 * (edits.fewest + 1):
        raise ValueError(
            "min_chars must leave four characters for each of the max_edits + 1 segments"
        )
    removals = _find_removals(_explode_lines(docs), edits, min_chars)
    same_document = (docs["doc_id"] == removals["doc_id"]) & (
        F.xxhash64(docs["text"]) == removals["version"]
    )

    def rebuild_text(lines: Column) -> Column:
        kept_line_nos = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removals["line_nos"]
        )
        return F.array_join(
            F.transform(kept_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    text = F.when(removals["line_nos"].isNull(), docs["text"]).otherwise(
        let(F.split(docs["text"], "\n"), rebuild_text)
    )
    return (
        docs.join(removals.hint("shuffle_hash"), same_document, "left"),
        removals,
        text,
    )


def _columns_with_overrides(docs: DataFrame, /, **overrides: Column) -> list[Column]:
    columns = {
        name: docs["`" + name.replace("`", "``") + "`"] for name in docs.columns
    } | overrides
    return [column.alias(name) for name, column in columns.items()]


def _is_non_blank(text: Column) -> Column:
    """Check for non-whitespace content. The first byte nearly always decides, which avoids decoding for the regex."""
    return (text >= "!") | text.rlike(r"\S")


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank line."""
    return (
        docs.where(F.col("doc_id").isNotNull())
        .select("doc_id", F.xxhash64("text").alias("version"), "text")
        .select(
            "doc_id",
            "version",
            F.posexplode(F.split("text", "\n")).alias("line_no", "line"),
        )
        .where(_is_non_blank(F.col("line")))
    )


def _hash_lines(lines: DataFrame) -> DataFrame:
    """Add two hashes that together identify a line's content."""
    return lines.withColumns(
        {"hash": F.xxhash64("line"), "check": F.xxhash64(F.lit(1), "line")}
    )


def _place() -> Column:
    """Return a line's corpus-wide sort key."""
    return F.col("doc_id").cast("decimal(19)") * 2**31 + F.col("line_no")


def _find_candidates(
    lines: DataFrame, edits: _EditBudget, min_chars: int
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct lines that have exact duplicates or need comparing, and the small-bucket candidate pairs.

    Neither result includes text. Computing them requires a temporary copy of all distinct lines, which is freed here,
    before the corpus is shuffled again.
    """
    spark = lines.sparkSession
    run_in_outer_scope = copy_context().run
    line_counts = (
        _hash_lines(
            lines.groupBy("line").agg(
                F.min(_place()).alias("first"), F.count("*").alias("copies")
            )
        )
        .withColumn("line", _last_bytes_binary(F.col("line")))
        .withColumn(
            "sampled_line", F.when(F.pmod("hash", _LINES_PER_PROBE) == 0, F.col("line"))
        )
    )
    with scratch_scope(spark):
        distinct_lines = settle(line_counts, "distinct-lines")
        entries = _find_shared_buckets(distinct_lines, edits, min_chars)
        pairs = run_in_outer_scope(
            settle, _find_small_bucket_pairs(entries, edits), "line-pairs"
        )
        candidates = (
            distinct_lines.select("hash", "check", "first", "copies")
            .join(
                _select_lines_to_compare(entries, pairs).hint("shuffle_hash"),
                "hash",
                "left",
            )
            .where((F.col("copies") > 1) | F.col("buckets").isNotNull())
        )
        return run_in_outer_scope(settle, candidates, "notable-lines"), pairs


def _find_removals(lines: DataFrame, edits: _EditBudget, min_chars: int) -> DataFrame:
    """Return the line numbers to remove and the duplicate counts for each affected document."""
    candidates, pairs = _find_candidates(lines, edits, min_chars)
    is_exact_dup = F.col("place") > F.col("first")
    salts = get_hot_key_salts(candidates, "hash", "copies")
    candidate_lines = settle(
        salted_join(
            _hash_lines(lines),
            candidates.hint("shuffle_hash"),
            ["hash", "check"],
            salts,
            F.col("doc_id"),
        )
        .withColumn("place", _place())
        .where(F.col("buckets").isNotNull() | is_exact_dup)
        .select(
            "doc_id",
            "version",
            "line_no",
            is_exact_dup.alias("exact"),
            *(
                F.when(~is_exact_dup, F.col(name)).alias(name)
                for name in ("place", "hash", "line", "buckets")
            ),
        )
        .withColumn("length", F.length("line")),
        "suspect-lines",
    )
    columns = ["doc_id", "version", "line_no", "exact"]
    first_occurrences = candidate_lines.where(~F.col("exact"))
    near_duplicates = first_occurrences.join(
        _find_near_duplicates(first_occurrences, pairs, edits), "hash", "left_semi"
    )
    duplicates = (
        candidate_lines.where("exact")
        .select(columns)
        .union(near_duplicates.select(columns))
    )
    return settle(
        duplicates.repartition("doc_id")
        .distinct()
        .groupBy("doc_id", "version")
        .agg(
            F.collect_list("line_no").alias("line_nos"),
            F.count_if("exact").alias("n_exact"),
            F.count_if(~F.col("exact")).alias("n_near"),
        ),
        "removed-lines",
    )


def _build_bucket_entries(
    lines: DataFrame,
    edits: _EditBudget,
    min_chars: int,
    segment_ids: range,
    indexed: bool,
) -> DataFrame:
    """Return the `key` and `spot` of each line's index entries for `segment_ids`, or of its probes if not `indexed`.

    With `k` edits, some unchanged segment `i` has `i` edits before it and at most `k - i` after it. Anchoring each
    segment to the nearer end of the line therefore leaves only a few shifts to probe. The key of a wide segment starts
    at its first space, so that adjacent shifts usually produce the same key. Equal segments always do. The `line`
    column must have one byte per character.

    Only one line of a pair needs to find the other. Across length classes, that is the longer line. Within a class,
    split their alignment wherever the leading line reaches a segment boundary: an unchanged piece is then a segment of
    that line, and lies closer to the nearer end in the other. Shifts away from that end are therefore never probed.
    """
    length, allowed, part, last_part = map(F.col, "length allowed part last".split())
    shortest, longest, width, slack, max_shift, pos = map(
        F.col, "shortest longest width slack reach at".split()
    )
    first_shift = F.col("first_shift")
    last_shift = F.col("last_shift")

    def find_next_space(start: Column) -> Column:
        """A final UTF-8 byte never starts a multibyte character, so the cast region still has one character per byte."""
        return F.position(F.lit(" "), F.col("region").cast("string"), start)

    def find_key_start(segment_start: Column) -> Column:
        return F.when(
            slack > 0, F.least(find_next_space(segment_start), segment_start + slack)
        ).otherwise(segment_start)

    target_lengths = (
        [length]
        if indexed
        else [F.greatest(length - allowed, F.lit(min_chars)), length]
    )
    is_left_anchored = 2 * part <= last_part
    start = F.when(is_left_anchored, part * width).otherwise(
        length - (last_part + 1 - part) * width
    )
    # The anchored side must absorb any length difference that the other side's edit budget can't.
    min_gap = F.greatest(-max_shift, length - longest - (allowed - max_shift))
    max_gap = F.when(
        length > longest, F.least(max_shift, length - shortest + (allowed - max_shift))
    ).otherwise(0)
    regions = (
        lines.select("hash", "line", F.length("line").alias("length"))
        .where(length >= min_chars)
        .withColumn("allowed", edits.at(length))
        .withColumn(
            "shortest",
            F.explode(
                F.array_distinct(F.array(*map(edits.shortest_in_class, target_lengths)))
            ),
        )
        .withColumns(
            {
                "longest": edits.longest_in_class(shortest),
                "width": edits.segment_width(shortest),
            }
        )
        .withColumn("last", edits.at(longest))
        .withColumn("allowed", F.least(allowed, last_part))
        .withColumn(
            "slack",
            F.least(F.greatest(width - _KEY_CHARS, F.lit(0)), F.lit(_KEY_CHARS)),
        )
        .withColumn("part", F.explode(F.lit(list(segment_ids))))
        .where(part <= allowed)
        .withColumn(
            "reach",
            (
                F.lit(0)
                if indexed
                else F.when(is_left_anchored, part).otherwise(allowed - part)
            ),
        )
        .withColumn(
            "first_shift", F.when(is_left_anchored, min_gap).otherwise(-max_gap)
        )
        .withColumn(
            "last_shift",
            F.greatest(
                F.when(is_left_anchored, max_gap).otherwise(-min_gap), first_shift
            ),
        )
        .withColumn("skipped", start + first_shift)
        .withColumn(
            "region",
            F.substring("line", F.col("skipped") + 1, width + last_shift - first_shift),
        )
        .withColumn("region", F.concat("region", F.lit(b" ")))
        .withColumn(
            "home",
            F.when(
                length.between(shortest, longest), find_key_start(1 - first_shift)
            ).otherwise(0),
        )
    )
    if indexed:
        key_positions = regions.withColumn("at", F.col("home"))
    else:
        # A shift repeats the previous shift's key, unless it has just passed a space or finds none within the slack.
        has_new_key = (
            (slack == 0)
            | (pos == 1)
            | (F.pmod(find_next_space(pos - 1) - pos, 2**31 - 1) >= slack)
        )
        shifted = regions.withColumn(
            "at",
            F.explode(F.sequence(F.lit(1), last_shift - first_shift + 1, F.lit(1))),
        )
        key_positions = (
            shifted.where(has_new_key)
            .withColumn("at", find_key_start(pos))
            .where(pos != F.col("home"))
        )
    return key_positions.select(
        "hash",
        F.xxhash64(shortest, part, F.substring("region", pos, width - slack)).alias(
            "key"
        ),
        _encode_position(F.col("skipped") + pos - 1, length, part, indexed).alias(
            "spot"
        ),
    )


def _encode_position(
    cut: Column, length: Column, part: Column, indexed: bool
) -> Column:
    packed_lengths = F.shiftleft(cut.cast("long"), _REST_BITS) + F.least(
        length - cut, F.lit(2**_REST_BITS - 1)
    )
    return 2 * (F.shiftleft(packed_lengths, _PART_BITS) + part) + int(indexed)


def _decode_position() -> dict[str, Column]:
    """Unpack `spot` into the key offset (`cut`), line `length`, segment index (`part`) and `indexed` flag.

    `length` is underestimated if the suffix length overflows its bit field. This only admits more candidate pairs.
    """
    cut = F.shiftright("spot", _REST_BITS + _PART_BITS + 1).cast("int")
    return {
        "cut": cut,
        "length": cut
        + F.shiftright("spot", _PART_BITS + 1)
        .bitwiseAND(2**_REST_BITS - 1)
        .cast("int"),
        "part": F.shiftright("spot", 1).bitwiseAND(2**_PART_BITS - 1).cast("int"),
        "indexed": F.col("spot").bitwiseAND(1) == 1,
    }


def _find_shared_buckets(
    distinct_lines: DataFrame, edits: _EditBudget, min_chars: int
) -> DataFrame:
    """Return the entries of buckets shared by multiple lines. Most lines have none and are never compared."""

    def build_entries(
        lines: DataFrame, pass_id: int = 0, n_passes: int = 1
    ) -> list[DataFrame]:
        return [
            _build_bucket_entries(
                lines,
                edits,
                min_chars,
                range(pass_id, MAX_LIMIT + 1, n_passes),
                indexed,
            )
            for indexed in (True, False)
        ]

    sample = union_all(
        build_entries(
            distinct_lines.select("hash", F.col("sampled_line").alias("line"))
        )
    )
    hot_keys = get_hot_key_counts(
        sample.groupBy("key").agg((F.count("*") * _LINES_PER_PROBE).alias("size")),
        "key",
        "size",
    )
    n_partitions = max(
        _get_shuffle_partitions(distinct_lines),
        distinct_lines.count() // _INDEX_TASK_LINES,
    )
    return union_all(
        [
            _find_shared_entries(
                *build_entries(distinct_lines, pass_id, TURNS), hot_keys, n_partitions
            )
            for pass_id in range(TURNS)
        ]
    )


def _find_shared_entries(
    indexed: DataFrame, probes: DataFrame, hot_keys: dict[int, int], n_partitions: int
) -> DataFrame:
    """Return entries that share a key with another line's entry, at least one being indexed, with their bucket `size`.

    Only the index is aggregated. The far more numerous probes are just looked up in it, and nearly all miss.
    `hot_keys` already have size estimates, so their entries are salted across all partitions and flagged by
    bitwise-inverting `spot`.
    """
    key, salted_key, position = map(F.col, ("key", "slot", "spot"))
    salt = F.hash("hash").bitwiseAND(_SALTS - 1) + 1
    is_hot = position < 0

    def toggle_salt(value: Column) -> Column:
        return F.when(is_hot, value.bitwiseXOR(salt)).otherwise(value)

    def salt_and_repartition(entries: DataFrame) -> DataFrame:
        flagged = entries.withColumn(
            "spot",
            F.when(key.isin(list(hot_keys)), F.bitwise_not(position)).otherwise(
                position
            ),
        )
        return flagged.select(
            toggle_salt(key).alias("slot"), "hash", "spot"
        ).repartition(n_partitions, "slot")

    index_aggs = (
        F.min("hash").alias("owner"),
        F.min("spot").alias("owner_spot"),
        F.count("*").alias("n_indexed"),
    )
    index = salt_and_repartition(indexed).groupBy("slot").agg(*index_aggs)
    # A bucket's sole index entry matches only itself and is filtered out, so the probes that hit it re-emit it.
    index_entry = F.struct(
        F.col("owner").alias("hash"), F.col("owner_spot").alias("spot")
    )
    matched = (
        salt_and_repartition(indexed)
        .union(salt_and_repartition(probes))
        .join(index.hint("shuffle_hash"), "slot", "left")
        .where(is_hot | (F.col("n_indexed") > 1) | (F.col("owner") != F.col("hash")))
        .select(
            "slot",
            F.inline(
                F.array(
                    F.struct("hash", "spot"),
                    F.when(F.col("n_indexed") == 1, index_entry),
                )
            ),
        )
        .dropna()
        .distinct()
        .withColumns(
            {
                "size": F.count("*").over(Window.partitionBy("slot")),
                "key": toggle_salt(salted_key),
            }
        )
    )
    size_estimates = F.create_map(
        *(F.lit(value) for item in hot_keys.items() for value in item)
    ).cast("map<long,long>")
    size = F.when(is_hot, size_estimates[key]).otherwise(F.col("size"))
    original_position = F.greatest(position, F.bitwise_not(position))
    return settle(
        matched.select(
            "hash", "key", original_position.alias("spot"), size.alias("size")
        ),
        "shared-entries",
    )


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _find_small_bucket_pairs(entries: DataFrame, edits: _EditBudget) -> DataFrame:
    """Return the distinct hash pairs (`one`, `other`) of lines that share a small bucket and pass the length filter."""
    small_buckets = (
        entries.where(F.col("size") <= CROWDED_LINES)
        .drop("size")
        .repartition(_get_shuffle_partitions(entries), "key")
    )
    small_buckets = small_buckets.withColumns(_decode_position()).withColumn(
        "allowed", edits.at(F.col("length"))
    )
    # The length filter is symmetric, so it doesn't matter yet which line comes first in the corpus.
    is_canonical_pair = F.expr(
        "IF(later.indexed, later.hash > earlier.hash, later.hash != earlier.hash)"
    )
    join_condition = (
        F.expr("later.key = earlier.key")
        & is_canonical_pair
        & _passes_count_filter(tallied=False)
    )
    return (
        small_buckets.alias("later")
        .join(small_buckets.where("indexed").alias("earlier"), join_condition)
        .selectExpr(
            "least(later.hash, earlier.hash) AS one",
            "greatest(later.hash, earlier.hash) AS other",
        )
        .distinct()
    )


def _select_lines_to_compare(entries: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return one row per line that appears in `pairs` or in a large bucket, listing its large `buckets`."""
    n_tiles = F.least(F.ceil(F.col("size") / TILE_LINES), F.lit(MAX_TILES)).cast("int")
    bucket = F.struct("cut", "part", "indexed", n_tiles.alias("tiles"), "key").alias(
        "bucket"
    )
    large_bucket_lines = (
        entries.where(F.col("size") > CROWDED_LINES)
        .withColumns(_decode_position())
        .select("hash", bucket)
    )
    paired_lines = pairs.select(
        F.explode(F.array("one", "other")).alias("hash"), F.lit(None)
    )
    return (
        large_bucket_lines.union(paired_lines)
        .groupBy("hash")
        .agg(F.collect_list("bucket").alias("buckets"))
    )


def _find_near_duplicates(
    lines: DataFrame, pairs: DataFrame, edits: _EditBudget
) -> DataFrame:
    """Return the `hash` of each line with an earlier near-duplicate in one of its buckets. Hashes may repeat."""
    lines = lines.select(
        "hash",
        "place",
        "line",
        "length",
        edits.at(F.col("length")).alias("allowed"),
        "buckets",
    )
    return _add_large_bucket_matches(
        _verify_candidate_pairs(pairs, lines, edits), lines, edits
    )


def _verify_candidate_pairs(
    pairs: DataFrame, lines: DataFrame, edits: _EditBudget
) -> DataFrame:
    """Return the `hash` of the later line in each near-duplicate pair.

    Edit distance is symmetric, so the `earlier` and `later` aliases need not reflect corpus order.
    """
    for side, hash_col in (("earlier", "one"), ("later", "other")):
        pairs = pairs.join(
            lines.hint("merge").alias(side), F.expr(f"{hash_col} = {side}.hash")
        )
    is_near_dup = (
        _bounded_edit_distance(
            F.col("earlier.line"), F.col("later.line"), F.expr(_ALLOWED), edits
        )
        >= 0
    )
    duplicate_hash = F.expr(
        "IF(earlier.place < later.place, later.hash, earlier.hash)"
    ).alias("hash")
    return settle(
        pairs.where(is_near_dup & F.expr("earlier.place != later.place")).select(
            duplicate_hash
        ),
        "near-lines",
    )


def _add_large_bucket_matches(
    matches: DataFrame, lines: DataFrame, edits: _EditBudget
) -> DataFrame:
    """Append the near-duplicates in large buckets to `matches`.

    Lines that have already matched are not checked again, but later lines can still match against them.
    """
    line, length, cut, bucket_idx = map(F.col, ("line", "length", "cut", "number"))
    can_match_short_line = edits.at(length - edits.fewest) == edits.fewest
    side_counts = {
        "left": F.slice("counts", 1, bucket_idx + 1),
        "right": F.slice("counts", bucket_idx + 2, F.size("counts")),
    }
    entries = settle(
        lines.where(F.size("buckets") > 0)
        .withColumn("buckets", F.sort_array("buckets"))
        .withColumn(
            "views",
            F.when(
                can_match_short_line, _projection_hashes(line, edits.fewest)
            ).otherwise(F.array()),
        )
        .withColumn("head", F.xxhash64(F.left(line, edits.segment_width(length))))
        .withColumn("counts", _segment_letter_counts(line, F.col("buckets.cut")))
        .select("*", F.posexplode("buckets").alias("number", "bucket"))
        .select("*", "bucket.*")
        .withColumns(
            {side: _encode_count_sums(counts) for side, counts in side_counts.items()}
        )
        .withColumns(
            {"left_text": F.left(line, cut), "right_text": F.substr(line, cut + 1)}
        )
        .drop("line", "buckets", "counts", "number", "bucket"),
        "crowded-entries",
    )

    def explode_sub_buckets(in_index: Column, replicate: Column) -> DataFrame:
        """Assign entries to sub-buckets: short lines by projection hash, long lines by tile.

        Projections for larger edit budgets would need alphabets too small to be selective. `in_index` indicates
        whether the earlier line of the pair comes from an index entry.
        """
        assigned_tile = F.pmod(F.hash("place"), F.col("tiles"))
        all_tiles = F.sequence(F.lit(0), F.col("tiles") - 1)
        tiles = F.when(replicate, all_tiles).otherwise(F.array(assigned_tile))
        sub_buckets = F.concat(
            "views", F.when(F.col("allowed") > edits.fewest, tiles).otherwise(F.array())
        )
        count_columns = {
            f"{side}{word}": F.col(side)[word]
            for side in ("left", "right")
            for word in range(_TALLY_WORDS)
        }
        return (
            entries.withColumns(count_columns)
            .withColumn("in_index", in_index)
            .withColumn("cell", F.explode(sub_buckets))
        )

    # Every entry is matched against earlier index entries. Index entries are also matched against earlier probes.
    indexed = F.col("indexed")
    later = explode_sub_buckets(
        F.explode(F.array_distinct(F.array(F.lit(True), ~indexed))),
        replicate=~F.col("in_index"),
    )
    earlier = explode_sub_buckets(indexed, replicate=indexed).hint("merge")
    # Lines with the same first segment are compared in that segment's bucket, so skip them in all others.
    should_compare = F.expr("later.part = 0 OR later.head != earlier.head")
    # Other lines that are identical from the key onward also share their last segment, so defer them to its bucket.
    is_deferred = F.expr(
        f"later.part BETWEEN 1 AND {_ALLOWED} - 1 AND later.right_text = earlier.right_text"
    )
    is_candidate = (
        should_compare
        & _passes_count_filter(tallied=True)
        & ~is_deferred
        & F.expr("earlier.place < later.place")
    )
    keys_match = F.expr(
        "later.key = earlier.key AND later.cell = earlier.cell AND later.in_index = earlier.in_index"
    )
    join_condition = keys_match & F.when(is_candidate, _sides_match(edits)).otherwise(
        False
    )
    # Pin the partition count: comparisons cost far more per byte than Spark assumes when it coalesces small partitions.
    n_partitions = _get_shuffle_partitions(lines)

    # First segments find most duplicates, so they get their own pass before all others.
    is_first_segment = F.col("part") == 0
    pass_filters = [
        is_first_segment,
        *(
            ~is_first_segment & (F.pmod("key", TURNS) == pass_id)
            for pass_id in range(TURNS)
        ),
    ]
    for pass_filter in [] if entries.isEmpty() else pass_filters:
        sides = later.where(pass_filter).join(
            matches, "hash", "left_anti"
        ), earlier.where(pass_filter)
        later_batch, earlier_batch = (
            side.repartition(n_partitions, "key", "cell", "in_index") for side in sides
        )
        duplicates = later_batch.alias("later").join(
            earlier_batch.alias("earlier"), join_condition, "left_semi"
        )
        matches = matches.union(
            settle(duplicates.select("hash").distinct(), "near-lines")
        )
    return matches


def _passes_count_filter(tallied: bool) -> Column:
    """Check whether `later` and `earlier` could have `part` edits before their shared key, and the remainder after it.

    Near-duplicates pass in at least one of their buckets. An edit changes a side's length by at most one, and its
    length and character counts combined by at most two. Character counts are only checked if `tallied` is set.
    """
    length_diffs = {
        "left": "later.cut - earlier.cut",
        "right": "later.length - later.cut - earlier.length + earlier.cut",
    }
    predicates = []
    for side, edits in _SIDE_EDITS.items():
        predicates.append(f"abs({length_diffs[side]}) <= {edits}")
        if tallied:
            count_diffs = [
                f"bit_count(later.{side}{word} ^ earlier.{side}{word})"
                for word in range(_TALLY_WORDS)
            ]
            predicates.append(
                f"abs({length_diffs[side]}) + {' + '.join(count_diffs)} <= 2 * {edits}"
            )
    return F.expr(" AND ".join(predicates))


def _sides_match(edits: _EditBudget) -> Column:
    """Verify the edit distance on each side of the shared key, which `_passes_count_filter` only approximates.

    The side with the smaller edit budget fails sooner, so it is checked first.

    Pairs with fewer than `part` edits before their key match in an earlier segment's bucket, and are skipped here.
    The last segment's bucket accepts them anyway, since lines with equal suffixes are compared only there.
    """
    min_edits = f"IF(later.part = {_ALLOWED}, 0, later.part)"
    format_struct = "struct(earlier.{0}_text AS one, later.{0}_text AS other, {1} AS needed, {2} AS allowed)".format
    left = format_struct("left", min_edits, _SIDE_EDITS["left"])
    right = format_struct("right", 0, _SIDE_EDITS["right"])
    sides = F.expr(
        f"IF(2 * later.part <= {_ALLOWED}, array({left}, {right}), array({right}, {left}))"
    )
    return F.forall(
        sides,
        lambda side: _bounded_edit_distance(side.one, side.other, side.allowed, edits)
        >= side.needed,
    )


def _bounded_edit_distance(
    source: Column, target: Column, threshold: Column, edits: _EditBudget
) -> Column:
    """Return the edit distance between substrings of an `earlier` and a `later` line, or -1 if above `threshold`."""

    def compute_banded(source: Column, target: Column, limit: int) -> Column:
        return let(
            banded_distance(source, target, limit),
            lambda dist: F.when(dist <= threshold, dist).otherwise(-1),
        )

    def compute_wide_band(trimmed_pair: Column) -> Column:
        source, target = trimmed_pair[0], trimmed_pair[1]
        # Removing the same number of trailing characters from both texts never increases the distance.
        prefixes = F.left(
            source, F.length(source) - F.length(target) + _OPENING_CHARS
        ), F.left(target, F.lit(_OPENING_CHARS))
        return (
            F.when(
                F.length(source) <= _COMPILED_CHARS,
                F.call_function("levenshtein", source, target, threshold),
            )
            .when(F.call_function("levenshtein", *prefixes, threshold) < 0, -1)
            .when(
                F.length(source) <= _DIAGONAL_CHARS,
                diagonal_distance(source, target, threshold),
            )
            .otherwise(compute_banded(source, target, edits.most))
        )

    narrow = compute_banded(source, target, edits.fewest)
    wide = measure_without_common_affixes(source, target, compute_wide_band)
    return F.when(F.expr(_ALLOWED) == edits.fewest, narrow).otherwise(wide)


def _to_alphabet_labels(line: Column) -> Column:
    """Replace each character with the label of its alphabet, starting from "A"."""
    codes = range(1, 0xC0)
    labels = "".join(chr(ord("A") + code % (8 * _TALLY_WORDS)) for code in codes)
    return F.translate(_last_bytes(line), "".join(map(chr, codes)), labels)


def _segment_letter_counts(line: Column, offsets: Column) -> Column:
    """Split the line at the ascending `offsets` and count each segment's alphabet labels modulo 16, one byte each."""
    base_codes = F.lit([ord("A") + 8 * word_idx for word_idx in range(_TALLY_WORDS)])

    def count_labels(segment: Column) -> Column:
        def pack_count(packed: Column, code: Column) -> Column:
            count = F.octet_length(segment) - F.octet_length(
                F.replace(segment, F.char(code))
            )
            return F.shiftleft(packed, 8).bitwiseOR(count.bitwiseAND(15))

        return F.transform(
            base_codes,
            lambda base: F.aggregate(
                F.sequence(base, base + 7), _empty_bitmask(), pack_count
            ),
        )

    def count_per_segment(labels: Column) -> Column:
        def count_in_range(start: Column, end: Column) -> Column:
            return let(
                F.substring(labels, start + 1, end - start).cast("string"), count_labels
            )

        return F.zip_with(
            F.concat(F.lit([0]), offsets),
            F.concat(offsets, F.array(F.length(labels))),
            count_in_range,
        )

    return let(_to_alphabet_labels(line).cast("binary"), count_per_segment)


def _encode_count_sums(counts: Column) -> Column:
    """Sum the per-segment `counts` and encode them in a cyclic Johnson code, where each increment flips one bit."""

    def encode_sums(sums: Column) -> Column:
        def pack_code(packed: Column, shift: Column) -> Column:
            count = (
                F.call_function("shiftright", sums, shift).bitwiseAND(15).cast("int")
            )
            byte = F.call_function("shiftright", F.lit(0xFF00FF), count).bitwiseAND(
                0xFF
            )
            return F.shiftleft(packed, 8).bitwiseOR(byte)

        return F.aggregate(F.lit(list(range(0, 64, 8))), _empty_bitmask(), pack_code)

    def aggregate_word(word_idx: Column) -> Column:
        def add_counts(acc: Column, segment_counts: Column) -> Column:
            return (acc + segment_counts[word_idx]).bitwiseAND(0x0F0F0F0F0F0F0F0F)

        return F.aggregate(counts, _empty_bitmask(), add_counts, encode_sums)

    return F.transform(F.lit(list(range(_TALLY_WORDS))), aggregate_word)


def _empty_bitmask() -> Column:
    return F.lit(0).cast("long")


def _projection_hashes(line: Column, max_edits: int) -> Column:
    """Hash the line's projection onto each of `2 * max_edits + 1` disjoint alphabets.

    An edit affects at most two alphabets, so near-duplicates share at least one projection. Lines that merely share
    boilerplate don't, which splits a large bucket without false negatives.
    """
    return F.transform(
        _project_by_alphabet(line, 2 * max_edits + 1),
        lambda projection, i: F.hash(i, projection),
    )


def _project_by_alphabet(line: Column, n_alphabets: int) -> Column:
    """Project the line onto each of `n_alphabets` disjoint alphabets by dropping all other characters."""
    alphabets = [
        "".join(f"\\x{code:02x}" for code in range(start, 0xC0, n_alphabets))
        for start in range(n_alphabets)
    ]
    drop_patterns = [f"[^{alphabet}]+" for alphabet in alphabets]
    return let(
        _last_bytes(line),
        lambda text: F.array(
            *(F.regexp_replace(text, pattern, "") for pattern in drop_patterns)
        ),
    )


def _last_bytes_binary(line: Column) -> Column:
    """Return `_last_bytes` as binary, which gives Spark constant-time access to any character."""
    is_ascii = F.length(line) == F.octet_length(line)
    return F.when(is_ascii, line.cast("binary")).otherwise(
        F.encode(_last_bytes(line), "ISO-8859-1")
    )


def _last_bytes(line: Column) -> Column:
    """Replace each character with its last UTF-8 byte, which determines its alphabet."""
    return F.regexp_replace(
        F.decode(line.cast("binary"), "ISO-8859-1"), r"[\x80-\xff](?=[\x80-\xbf])", ""
    )
