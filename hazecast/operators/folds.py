"""Expanding-window folds for walk-forward validation. Each test period follows all of its training rows.

There is no gap between the train and test sets, so the last training labels are observed during the test period.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, TimestampType

from hazecast.functions.utc import from_epoch_micros, timestamp_literal
from hazecast.operators.ordered import with_position
from hazecast.schema import build_schema

DEFAULT_FOLDS = 3

FOLD_SCHEMA = build_schema(
    fold=IntegerType(),
    **dict.fromkeys(
        ("train_start", "train_end", "test_start", "test_end"), TimestampType()
    ),
    n_train=LongType(),
    n_test=LongType(),
)


class InsufficientTimestampsError(ValueError):
    """Raised when there are too few distinct timestamps for an initial training period and one test period per fold."""


@dataclass(frozen=True)
class Fold:
    fold: int
    train_start: datetime
    train_end: datetime
    test_start: datetime
    test_end: datetime
    n_train: int
    n_test: int

    def trains_on(self) -> Column:
        return F.col("timestamp") <= timestamp_literal(self.train_end)

    def tests_on(self) -> Column:
        return F.col("timestamp").between(
            timestamp_literal(self.test_start), timestamp_literal(self.test_end)
        )


def build_time_series_folds(
    examples: DataFrame, n_folds: int = DEFAULT_FOLDS
) -> list[Fold]:
    """Cut the distinct timestamps into `n_folds + 1` equal periods, the remainder going to the first.

    Fold `i` tests on period `i + 1` and trains on everything before it. Cutting on timestamps rather than
    rows keeps all locations' observations of one hour on the same side.
    """
    timestamp_counts = examples.groupBy("timestamp").agg(F.count("*").alias("n_rows"))
    n_timestamps = timestamp_counts.count()
    if n_timestamps <= n_folds:
        raise InsufficientTimestampsError(
            f"{n_folds} folds need at least {n_folds + 1} distinct timestamps; the examples have {n_timestamps}"
        )

    micros = F.unix_micros("timestamp")
    periods = sorted(
        with_position(timestamp_counts, [], "timestamp")
        .groupBy(period_index_by_position(F.lit(n_timestamps), n_folds).alias("period"))
        .agg(
            F.min(micros).alias("start"),
            F.max(micros).alias("end"),
            F.sum("n_rows").alias("n_rows"),
        )
        .collect()
    )
    return [
        Fold(
            fold=fold_index,
            train_start=from_epoch_micros(periods[0].start),
            train_end=from_epoch_micros(periods[fold_index].end),
            test_start=from_epoch_micros(test_period.start),
            test_end=from_epoch_micros(test_period.end),
            n_train=sum(period.n_rows for period in periods[: fold_index + 1]),
            n_test=test_period.n_rows,
        )
        for fold_index, test_period in enumerate(periods[1:])
    ]


def period_index_by_position(n_timestamps: Column, n_folds: int) -> Column:
    """Return the period index for the row's `position` among `n_timestamps` distinct timestamps."""
    period_length = F.floor(n_timestamps / (n_folds + 1))
    remainder = n_timestamps % (n_folds + 1)
    return F.greatest(
        F.lit(0), F.floor((F.col("position") - remainder) / period_length)
    )


def period_index_by_timestamp(period_ends: Sequence[datetime]) -> Column:
    """Return the index of the first period ending at or after the row's timestamp. `period_ends` must be ascending."""
    return sum(
        (F.col("timestamp") > timestamp_literal(end)).cast("int") for end in period_ends
    )


def assign_test_fold(folds: Sequence[Fold]) -> Column:
    """Return the index of the fold whose test period contains the row, or null if there is none."""
    return F.coalesce(*(F.when(fold.tests_on(), fold.fold) for fold in folds))
