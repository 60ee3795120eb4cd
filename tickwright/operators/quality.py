"""Generic data quality checks for any table and column, and the seven checks that ticks must pass."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tickwright.functions.numbers import bitmap_bit_mask, bitmap_word_index
from tickwright.operators.joins import broadcast_if_small, join_skewed


@dataclass(frozen=True)
class RowCheck:
    """A check that counts one failure for each row where the `broken` predicate is true."""

    name: str
    broken: Column


@dataclass(frozen=True)
class ValueCheck:
    """A check that counts one failure for each distinct value of `column` returned by `offenders`.

    For an accepted-values check, `accepted` is the reference table of allowed values.
    """

    name: str
    column: str
    offenders: Callable[[DataFrame], DataFrame]
    accepted: DataFrame | None = None

    def failing_values(self, df: DataFrame) -> DataFrame:
        """Return the values that fail the check, ignoring nulls."""
        return self.offenders(
            df.select(self.column).filter(F.col(self.column).isNotNull())
        ).select(self.column)

    def failing_rows(self, df: DataFrame) -> DataFrame:
        """Return the rows that contain a failing value."""
        return join_skewed(df, self.failing_values(df), self.column, "left_semi")


Check = RowCheck | ValueCheck


def not_null(column: str) -> RowCheck:
    """Build a check that `column` is not null."""
    return RowCheck(f"not_null_{column}", F.col(column).isNull())


def positive_value(column: str) -> RowCheck:
    """Build a check that `column` is non-null and greater than zero."""
    return RowCheck(
        f"positive_value_{column}", ~F.coalesce(F.col(column) > 0, F.lit(False))
    )


def _find_duplicate_candidates(values: DataFrame, column: str) -> DataFrame:
    """Prefilter integer values, dropping those that a bitmap proves unique.

    A bitmap word contains a duplicate if and only if it has more rows than set bits. Nearby keys share a word, so up
    to 64 of them are shuffled as one row.
    """
    word_index = bitmap_word_index(F.col(column)).alias("_word")
    duplicate_counts = values.groupBy(word_index).agg(
        (F.count("*") - F.bit_count(F.bit_or(bitmap_bit_mask(F.col(column))))).alias(
            "_extra"
        )
    )
    candidate_words = duplicate_counts.filter(F.col("_extra") > 0).select("_word")
    if not (count := candidate_words.count()):
        return values.limit(0)
    return values.select(column, word_index).join(
        broadcast_if_small(candidate_words, count), "_word", "left_semi"
    )


def unique(column: str) -> ValueCheck:
    """Build a check that `column` has no duplicate values."""

    def find_duplicates(values: DataFrame) -> DataFrame:
        if isinstance(values.schema[0].dataType, IntegralType):
            values = _find_duplicate_candidates(values, column)
        return (
            values.groupBy(column)
            .agg(F.count("*").alias("_rows"))
            .filter(F.col("_rows") > 1)
        )

    return ValueCheck(f"unique_{column}", column, find_duplicates)


def accepted_values(column: str, accepted: DataFrame) -> ValueCheck:
    """Build a check that every value of `column` appears in the single-column table `accepted`."""
    return ValueCheck(
        f"accepted_values_{column}",
        column,
        lambda values: values.distinct().join(
            accepted.toDF(column), column, "left_anti"
        ),
        accepted,
    )


def build_tick_checks(watched_symbols: DataFrame) -> list[Check]:
    """Build the checks for staged ticks, using `watched_symbols` as the accepted symbols."""
    return [
        unique("id"),
        not_null("symbol"),
        accepted_values("symbol", watched_symbols.select("symbol")),
        not_null("price"),
        positive_value("price"),
        positive_value("volume"),
        not_null("event_timestamp"),
    ]


def _split_checks_by_type(
    checks: Sequence[Check],
) -> tuple[list[RowCheck], list[ValueCheck]]:
    return [c for c in checks if isinstance(c, RowCheck)], [
        c for c in checks if isinstance(c, ValueCheck)
    ]


def _count_failures_in_one_scan(
    df: DataFrame, row_checks: list[RowCheck], accepted_values_check: ValueCheck | None
) -> DataFrame:
    """Return one row with a failure count column for each row check and the optional accepted-values check."""
    failure_counts = [
        F.count_if(check.broken).alias(check.name) for check in row_checks
    ]
    if accepted_values_check is None:
        return df.agg(*failure_counts)
    accepted = (
        accepted_values_check.accepted.toDF("_value")
        .distinct()
        .withColumn("_is_accepted", F.lit(True))
    )
    counts_by_value = (
        df.groupBy(F.col(accepted_values_check.column).alias("_value"))
        .agg(*failure_counts)
        .join(accepted, "_value", "left")
    )
    return counts_by_value.agg(
        F.count_if(F.col("_value").isNotNull() & F.col("_is_accepted").isNull()).alias(
            accepted_values_check.name
        ),
        *[
            F.coalesce(F.sum(check.name), F.lit(0)).alias(check.name)
            for check in row_checks
        ],
    )


def build_check_report(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Build a report with one row (`check_name`, `failures`, `passed`) per check.

    All row checks and one accepted-values check share a single scan.
    """
    row_checks, value_checks = _split_checks_by_type(checks)
    accepted_values_check = next(
        (
            check
            for check in reversed(value_checks)
            if row_checks and check.accepted is not None
        ),
        None,
    )
    standalone_checks = [
        check for check in value_checks if check is not accepted_values_check
    ]
    results = [
        check.failing_values(df).agg(F.lit(check.name), F.count("*"))
        for check in standalone_checks
    ]
    if row_checks:
        results.append(
            _count_failures_in_one_scan(df, row_checks, accepted_values_check).unpivot(
                [], None, "check_name", "failures"
            )
        )
    failures = reduce(DataFrame.union, results).toDF("check_name", "failures")
    return failures.withColumn("passed", F.col("failures") == 0)


def find_offending_values(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return the failing values for each value check in `checks`, cast to strings."""
    _, value_checks = _split_checks_by_type(checks)
    results = [
        check.failing_values(df).select(
            F.lit(check.name), F.col(check.column).cast("string")
        )
        for check in value_checks
    ]
    return reduce(DataFrame.union, results).toDF("check_name", "value")


def find_violations(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return each row once per check it fails, with `check_name` as the first column."""
    row_checks, value_checks = _split_checks_by_type(checks)
    results = [
        check.failing_rows(df).withColumn("check_name", F.lit(check.name))
        for check in value_checks
    ]
    if row_checks:
        failed_check_names = F.array_compact(
            F.array(*[F.when(check.broken, check.name) for check in row_checks])
        )
        results.append(df.withColumn("check_name", F.explode(failed_check_names)))
    return reduce(DataFrame.unionByName, results).select("check_name", *df.columns)
