"""Run SQL on a stored lake with the full access policy enforced for a persona and principal."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs.inspection import QUERYABLE_TABLES
from tillhouse.model import DIM_COMPANY, FACT, REVENUE_SUMMARY
from tillhouse.plans.access import (
    LAKE_POLICY,
    AccessPolicy,
    apply_persona_policy,
    filter_visible_payments,
)
from tillhouse.session import create_small_dataframe
from tillhouse.sources.tables import Lake

_TABLE_SPECS = {f"{spec.layer}.{spec.name}": spec for spec in QUERYABLE_TABLES}

# Logical plan leaf nodes that do not read data from outside the query.
_ALLOWED_LEAF_NODES = {
    "LocalRelation",
    "OneRowRelation",
    "Range",
    "CTERelationRef",
    "UnionLoopRef",
}


@dataclass(frozen=True)
class GovernedLake:
    """A lake with an access policy and ``grants``. ``secret`` overrides the configured tokenization secret."""

    lake: Lake
    grants: DataFrame
    policy: AccessPolicy = LAKE_POLICY
    secret: str | None = None

    def __post_init__(self) -> None:
        if unknown_tables := set(self.policy.tags) - set(_TABLE_SPECS):
            raise ValueError(
                f"The lake lacks the tagged tables {sorted(unknown_tables)}"
            )

    def query(self, sql: str, persona: str, principal: str) -> DataFrame:
        """Run a query against tables named ``<layer>_<name>``, such as ``gold_fact_money_in``.

        The query, including its filters, only sees data that the persona and principal can access.
        No data is copied. Raises ``PermissionError`` for an unknown persona, a denied table, or a
        query that references any other source, such as a catalog table or a path.
        """
        if persona not in self.policy.personas:
            raise PermissionError(f"{persona!r} is not a persona")
        sql_tokens = set(re.findall(r"\w+", sql.lower()))
        referenced_tables = {
            name: table
            for table in _TABLE_SPECS
            if (name := table.replace(".", "_")) in sql_tokens
        }
        views = {
            name: self._view(table, persona, principal)
            for name, table in referenced_tables.items()
        }

        # Analyze the query with empty tables in place of the views. Any remaining scan is unauthorized.
        spark = self.lake.spark
        empty_views = {
            name: create_small_dataframe(spark, [], view.schema.toDDL())
            for name, view in views.items()
        }
        analyzed_plan = (
            _run_scoped_sql(spark, sql, empty_views)._jdf.queryExecution().analyzed()
        )
        if set(_iter_leaf_node_names(analyzed_plan)) - _ALLOWED_LEAF_NODES:
            raise PermissionError(
                "A governed query can read only the tables named <layer>_<name>"
            )
        return _run_scoped_sql(spark, sql, views)

    def _view(self, table: str, persona: str, principal: str) -> DataFrame:
        spec = _TABLE_SPECS[table]
        df = self.lake.table(spec).read()
        if persona not in self.policy.see_all_rows:
            if spec == REVENUE_SUMMARY:
                raise PermissionError(
                    f"{table} adds up payments that {principal!r} may not see"
                )
            if spec == FACT:
                companies_df = self.lake.table(DIM_COMPANY).read()
                df = filter_visible_payments(df, self.grants, companies_df, principal)
        return apply_persona_policy(df, table, persona, self.policy, self.secret)


def _run_scoped_sql(
    spark: SparkSession, sql: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Run ``sql`` as a subquery to rule out commands, exposing ``tables`` as query-scoped CTEs."""
    query = f"SELECT * FROM (\n{sql}\n)"
    if not tables:
        return spark.sql(query)
    ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in tables)
    return spark.sql(
        f"WITH {ctes} {query.replace('{', '{{').replace('}', '}}')}", **tables
    )


def _iter_leaf_node_names(plan: JavaObject) -> Iterator[str]:
    def iter_scala_seq(seq: JavaObject) -> Iterator[JavaObject]:
        return map(seq.apply, range(seq.size()))

    for subplan in (plan, *iter_scala_seq(plan.subqueriesAll())):
        yield from (leaf.nodeName() for leaf in iter_scala_seq(subplan.collectLeaves()))
