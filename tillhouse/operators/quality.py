"""Data quality checks: row-level rules, referential integrity and key uniqueness.

A rule is a name and a SQL predicate, so rule sets can be stored as configuration. Any number of
rules can be evaluated in a single scan.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.layout import coalesce_if_tiny
from tillhouse.operators.merge import union_all
from tillhouse.sources.tables import Field, sql_string

MIN_QUALITY_SCORE = 0.9


class ConstraintViolation(Exception):
    """Raised when a table violates a constraint that downstream consumers rely on."""


@dataclass(frozen=True)
class Rule:
    """A named row-level check. A row fails if ``condition`` is false or null."""

    name: str
    condition: str

    def __post_init__(self) -> None:
        if not self.name or "," in self.name:
            raise ValueError(f"A rule needs a name without commas, not {self.name!r}")


def all_of(name: str, conditions: Iterable[str]) -> Rule:
    """Combine conditions into one rule that fails if any of them fails."""
    return Rule(
        name, " AND ".join(f"({condition})" for condition in conditions) or "true"
    )


def not_null(name: str, *columns: str) -> Rule:
    return all_of(name, (f"{column} IS NOT NULL" for column in columns))


def in_range(name: str, column: str, low: float, high: float) -> Rule:
    """Require values between ``low`` and ``high``, inclusive. Nulls pass."""
    return Rule(name, f"{column} IS NULL OR {column} >= {low} AND {column} <= {high}")


def matches(name: str, pattern: str, *columns: str) -> Rule:
    """Require values to fully match a regular expression. Nulls pass."""
    return all_of(
        name, (f"{col} IS NULL OR {full_match_sql(col, pattern)}" for col in columns)
    )


def one_of(name: str, column: str, allowed: Collection[str]) -> Rule:
    """Require values to be in ``allowed``. Nulls fail."""
    return Rule(name, f"{column} IN ({', '.join(map(sql_string, allowed))})")


def max_length(name: str, widths: Mapping[str, int]) -> Rule:
    """Limit each column to the number of characters given in ``widths``. Nulls pass."""
    return all_of(
        name,
        (f"{col} IS NULL OR length({col}) <= {width}" for col, width in widths.items()),
    )


def required_fields(name: str, fields: Iterable[Field]) -> Rule:
    """Build a rule for the fields' not-null constraints, which Parquet doesn't enforce."""
    return not_null(name, *(field.name for field in fields if field.required))


def fits_field_widths(name: str, fields: Iterable[Field]) -> Rule:
    """Build a rule for the fields' declared widths, which Parquet doesn't enforce."""
    return max_length(
        name, {field.name: field.width for field in fields if field.width}
    )


def fits_field_types(name: str, fields: Iterable[Field]) -> Rule:
    """Require values to be castable to their declared field types. Nulls pass."""
    return all_of(
        name,
        (
            f"{f.name} IS NULL OR try_cast({f.name} AS {f.type}) IS NOT NULL"
            for f in fields
        ),
    )


def full_match_sql(column: str, pattern: str) -> str:
    """Return a SQL predicate that is true if ``column`` fully matches ``pattern``."""
    anchored = rf"\A(?:{pattern})\z"
    return f"{column} RLIKE {sql_string(anchored)}"


def passes_all_rules(rules: Iterable[Rule]) -> Column:
    """Return a predicate that is true for rows that pass every rule."""
    return F.expr(all_of("all", (rule.condition for rule in rules)).condition)


def failed_rules(rules: Iterable[Rule]) -> Column:
    """Return the comma-separated names of the rules a row fails, in order; empty if none."""
    return F.concat_ws(",", *map(_rule_name_if_failed, rules))


def first_failed_rule(rules: Iterable[Rule]) -> Column:
    """Return the name of the first rule a row fails, or null if it passes all of them."""
    return F.coalesce(*map(_rule_name_if_failed, rules))


def has_failed_rule(rule_name: str) -> Column:
    """Return a predicate that is true if a row's ``failed_rules`` contains ``rule_name``."""
    return F.find_in_set(F.lit(rule_name), F.col("failed_rules")) > 0


def split_quarantine(checked_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into valid rows (empty ``failed_rules``) and rows to quarantine."""
    return checked_df.where("failed_rules = ''"), checked_df.where("failed_rules <> ''")


def rule_results(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per rule with its checked count, failed count and pass rate."""
    results = [
        F.struct(
            F.lit(rule.name).alias("rule_name"),
            F.count("*").alias("rows_checked"),
            F.count(_rule_name_if_failed(rule)).alias("rows_failed"),
        )
        for rule in rules
    ]
    per_rule_df = df.agg(F.array(*results).alias("results")).select(F.inline("results"))
    return per_rule_df.withColumn("pass_share", _pass_rate())


def quality_scores(
    checked_df: DataFrame,
    by: Sequence[str | Column],
    *measures: Column,
    min_score: float = MIN_QUALITY_SCORE,
) -> DataFrame:
    """Compute each group's pass rate from ``failed_rules``, flagging rates below ``min_score``."""
    counts_df = checked_df.groupBy(*by).agg(
        F.count("*").alias("rows_checked"),
        F.count_if(F.col("failed_rules") != "").alias("rows_failed"),
        *measures,
    )
    return add_quality_score(counts_df, min_score)


def add_quality_score(
    counts_df: DataFrame, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Add ``score`` and ``alarm`` columns derived from ``rows_checked`` and ``rows_failed``."""
    return counts_df.withColumns(
        {"score": _pass_rate(), "alarm": _pass_rate() < min_score}
    )


def most_failed_rule(rules: Iterable[Rule]) -> Column:
    """Aggregate to the most frequently failed rule, or null if none. Ties are broken by name."""
    rule_ranks = [
        F.struct(
            (-F.count_if(has_failed_rule(rule.name))).alias("rank"),
            F.lit(rule.name).alias("rule"),
        )
        for rule in rules
    ]
    most_failed = F.array_min(F.array(*rule_ranks))
    return F.when(most_failed["rank"] < 0, most_failed["rule"])


def add_membership_flag(
    df: DataFrame, column: str, lookup_df: DataFrame, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, true where the value of ``column`` is in the one-column ``lookup_df``."""
    keys_df = (
        coalesce_if_tiny(lookup_df)
        .toDF(column)
        .distinct()
        .withColumn(flag_col, F.lit(True))
    )
    return df.join(keys_df, column, "left").withColumn(
        flag_col, F.col(flag_col).isNotNull()
    )


def find_dangling_references(
    df: DataFrame, parents: Mapping[str, tuple[str, DataFrame]], *measures: Column
) -> DataFrame:
    """Return foreign key values missing from their parent tables, with ``measures`` per value.

    ``parents`` maps each reference name to its foreign key column and a one-column table of valid
    keys. All references are aggregated by value in one scan, so a hot key is joined only once.
    """

    def tag_with_parent(name: str, column: str) -> list[Column]:
        return [
            F.lit(name).alias("parent"),
            F.col(column).cast("string").alias("missing_value"),
        ]

    references = [
        F.struct(*tag_with_parent(name, column))
        for name, (column, _) in parents.items()
    ]
    parent_keys_df = union_all(
        keys.select(tag_with_parent(name, keys.columns[0]))
        for name, (_, keys) in parents.items()
    )
    join_keys = ["parent", "missing_value"]
    per_value_df = (
        df.select("*", F.inline(F.array(*references))).groupBy(join_keys).agg(*measures)
    )
    return per_value_df.where("missing_value IS NOT NULL").join(
        parent_keys_df, join_keys, "left_anti"
    )


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their total and distinct row counts."""
    return (
        df.groupBy(df.columns)
        .count()
        .groupBy(*key)
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("variants"))
        .where("row_count > 1")
    )


def require_primary_key(df: DataFrame, key: Sequence[str], table_name: str) -> None:
    """Raise ``ConstraintViolation`` unless ``key`` is unique and never null."""
    is_violation = (F.col("count") > 1) | ~passes_all_rules([not_null("key", *key)])
    example = df.groupBy(*key).count().where(is_violation).first()
    if example:
        raise ConstraintViolation(
            f"{table_name} has a null or repeated key: {example.asDict()}"
        )


def _rule_name_if_failed(rule: Rule) -> Column:
    return F.expr(f"if({rule.condition}, NULL, {sql_string(rule.name)})")


def _pass_rate() -> Column:
    return F.try_divide(
        F.col("rows_checked") - F.col("rows_failed"), F.col("rows_checked")
    )
