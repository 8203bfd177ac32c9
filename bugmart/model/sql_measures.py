"""Publish measures as table functions in a catalog database for SQL-only tools and users::

    USE bugs;
    SELECT * FROM published_measures;
    SELECT * FROM open_bugs(2025, 'project');
    SELECT member, open_bugs, correction_rate FROM measures(grouped_by => 'priority');

Only definitions are published, so each query reads the current table contents. Spark generates
the SQL from the same expressions that ``summarize`` evaluates, so each formula is defined once.
The definitions persist if the catalog has a metastore; otherwise they are available to all
sessions for the lifetime of the application.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from bugmart.functions.text import concat_distinct, match_form, to_sql_literals
from bugmart.model import cards
from bugmart.model import measures as m
from bugmart.model.attributes import (
    DERIVED_ATTRIBUTES,
    ROLE_BY_COLUMN,
    resolve_roles,
    resolve_attribute,
)
from bugmart.model.measure import Measure
from bugmart.model.star import coalesce_unknown, resolve_dependencies
from bugmart.model.summarize import resolve_simple_aggregates
from bugmart.schema import (
    CALENDAR,
    FACT_TABLE,
    FACT_TYPES,
    USER,
    WAREHOUSE_TYPES,
    to_ddl,
)
from bugmart.session import side_by_side
from bugmart.sources.revisions import create_empty_df

FIGURES = m.PUBLISHED | {"bugs_created": m.CREATED_BUGS} | cards.BY_NAME
GROUPINGS = {
    name: f"{name}_name" for name in ("project", "priority", "severity", "category")
}
TOTAL = "total"

MEASURE_LISTING_NAME = "published_measures"
NUMERIC_MEASURES_FUNCTION = "measures"
_ATTRIBUTES_VIEW = "bug_attributes"
_YEAR = "submitted_cal_year"
_PARAMETERS = f"report_year INT DEFAULT NULL, grouped_by STRING DEFAULT '{TOTAL}'"


def publish_measures(
    spark: SparkSession,
    database: str,
    metrics: Mapping[str, Measure | cards.Card] = FIGURES,
    groupings: Mapping[str, str] = GROUPINGS,
) -> None:
    """Publish ``metrics`` as table functions, replacing any published previously.

    ``database`` must contain the eleven warehouse tables. Each function takes a submission year
    (null for all years) and one of ``groupings`` or ``total``. It returns a ``value`` for each
    ``member`` that has facts; a total has a null member and returns a row even without facts.
    The ``measures`` function computes all numeric metrics in one scan, and the
    ``published_measures`` view lists the published names.
    """
    if invalid := [
        name
        for name in metrics
        if not name.isidentifier() or name == NUMERIC_MEASURES_FUNCTION
    ]:
        raise ValueError(f"These cannot be names of functions: {', '.join(invalid)}.")
    numeric = {
        name: metric for name, metric in metrics.items() if isinstance(metric, Measure)
    }
    builder = _StatementBuilder(spark, database, metrics.values(), groupings)
    bodies = {name: builder.figure(metric) for name, metric in metrics.items()}
    if numeric:
        bodies[NUMERIC_MEASURES_FUNCTION] = builder.measures(numeric).text

    def create_function(name: str) -> None:
        signature = f"{database}.{name}({_PARAMETERS})"
        spark.sql(
            f"CREATE OR REPLACE FUNCTION {signature} RETURNS TABLE RETURN {bodies[name]}"
        )

    listing_view = f"{database}.{MEASURE_LISTING_NAME}"
    previous_names = {NUMERIC_MEASURES_FUNCTION}
    if spark.catalog.tableExists(listing_view):
        previous_names.update(
            row.measure_name for row in spark.table(listing_view).collect()
        )
    spark.sql(
        f"CREATE OR REPLACE VIEW {database}.{_ATTRIBUTES_VIEW} AS {builder.attributes.text}"
    )
    side_by_side(spark, *(partial(create_function, name) for name in bodies))
    groupings_sql = f"array({to_sql_literals([*groupings, TOTAL])})"
    rows = ", ".join(
        f"('{name}', {name in numeric}, {groupings_sql})" for name in metrics
    )
    columns = "measure_name, is_number, groupings"
    spark.sql(f"CREATE OR REPLACE VIEW {listing_view} ({columns}) AS VALUES {rows}")
    for name in previous_names - bodies.keys():
        spark.sql(f"DROP FUNCTION IF EXISTS {database}.{name}")


class _Query:
    """A SQL query and its schema, used to render expressions as SQL via an empty DataFrame."""

    def __init__(
        self, spark: SparkSession, text: str, types: Mapping[str, str]
    ) -> None:
        self.text = text
        self.types = dict(types)
        self._spark = spark

    def select(
        self, columns: Mapping[str, Column], by: Iterable[str] | None = None
    ) -> _Query:
        """Add ``columns`` to the query, or compute them as aggregates grouped by ``by``."""
        empty_df = create_empty_df(self._spark, to_ddl(self.types)).select(
            *(column.alias(name) for name, column in columns.items())
        )
        base_cols = [
            name for name in (self.types if by is None else by) if name not in columns
        ]
        exprs = (
            f"{text} AS {name}"
            for name, text in zip(columns, _extract_column_sql(empty_df))
        )
        text = f"SELECT {', '.join([*base_cols, *exprs])} FROM ({self.text})"
        text += "" if by is None else f" GROUP BY {', '.join(base_cols)}"
        return self.wrapped(
            text, {c: self.types[c] for c in base_cols} | dict(empty_df.dtypes)
        )

    def only(self, *names: str) -> _Query:
        """Select only the named columns."""
        text = f"SELECT {', '.join(names)} FROM ({self.text})"
        return self.wrapped(text, {name: self.types[name] for name in names})

    def wrapped(self, text: str, types: Mapping[str, str]) -> _Query:
        """Create a query from handwritten SQL that wraps this one."""
        return _Query(self._spark, text, types)


class _StatementBuilder:
    """Builds metric SQL over a single view of the facts with all required ``attributes``."""

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        metrics: Iterable[Measure | cards.Card],
        groupings: Mapping[str, str],
    ) -> None:
        self.database = database
        self.groupings = {
            name: resolve_attribute(attr, resolve_roles())
            for name, attr in groupings.items()
        }
        required = [_YEAR, *self.groupings.values()]
        for metric in metrics:
            measures, candidates = _get_dependencies(metric)
            aggs = resolve_simple_aggregates(
                measures, [*self.groupings.values(), *candidates]
            )
            required += [
                *candidates,
                *(name for agg in aggs.values() for name in agg.needs()),
            ]
        self.attributes = _build_attribute_view(spark, database, required)

    def figure(self, metric: Measure | cards.Card) -> str:
        """Build the SQL function body for one metric."""
        measures, candidates = _get_dependencies(metric)
        query = self.measures(measures, *candidates)
        if isinstance(metric, Measure):
            return query.text
        if metric.separator is None:
            user_join = f"{self.database}.{USER.table} ON {USER.key} = _candidate"
            query = query.wrapped(
                f"SELECT * FROM ({query.text}) LEFT JOIN {user_join}",
                query.types | WAREHOUSE_TYPES[USER.table],
            )
            best = query.select(
                {"best": F.max(cards.developer_sort_key())}, by=["member"]
            )
            return (
                best.select({"value": cards.developer_label()})
                .only("member", "value")
                .text
            )
        ranked = query.wrapped(
            f"SELECT *, max(value) OVER (PARTITION BY member) AS most FROM ({query.text})",
            query.types | {"most": query.types["value"]},
        )
        top = when(col("value") == col("most"), col("_candidate"))
        return ranked.select(
            {"value": concat_distinct(top, metric.separator)}, by=["member"]
        ).text

    def measures(
        self, measures: Mapping[str, Measure], candidate: str | None = None
    ) -> _Query:
        """Aggregate per ``member`` and optional ``_candidate``, pre-aggregating per bug."""
        aggregates = resolve_simple_aggregates(measures, list(self.groupings.values()))
        aliases = {agg: f"_value_{n}" for n, agg in enumerate(aggregates)}
        keys = {"member": "string"}
        values = {
            aliases[agg]: resolved.row_value() for agg, resolved in aggregates.items()
        }
        if candidate:
            keys["_candidate"] = self.attributes.types[candidate]
            values["_candidate"] = col(candidate)

        cases = "".join(
            f" WHEN '{key}' THEN string({by})" for key, by in self.groupings.items()
        )
        facts = self.attributes.wrapped(
            f"SELECT *, CASE grouped_by WHEN '{TOTAL}' THEN NULL{cases}"
            " ELSE raise_error('There is no such grouping.') END AS member"
            f" FROM {self.database}.{_ATTRIBUTES_VIEW}"
            f" WHERE report_year IS NULL OR {self._in_year()}",
            self.attributes.types | {"member": "string"},
        )
        query = facts.select(values).only("member", "bug_id", *values)
        null_row = f"SELECT {', '.join(['NULL'] * len(query.types))} WHERE grouped_by = '{TOTAL}'"
        per_bug = {
            name: F.max(name) if agg.distinct else agg.reduce(col(name))
            for agg, name in aliases.items()
        }
        agg_cols = {agg: agg.reduce(col(name)) for agg, name in aliases.items()}
        return (
            query.wrapped(f"{query.text} UNION ALL {null_row}", query.types)
            .select(per_bug, by=[*keys, "bug_id"])
            .select(
                {name: measure.column(agg_cols) for name, measure in measures.items()},
                by=keys,
            )
        )

    def _in_year(self) -> str:
        """Build a predicate on the submission's calendar year that allows scan pruning.

        The date key either encodes that year or is an irregular key, such as 0, whose encoded
        year differs from its calendar year.
        """
        irregular = f"{self.database}.{CALENDAR.table} WHERE {CALENDAR.key} div 10000 != cal_year"
        max_irregular_key = f"(SELECT zeroifnull(max({CALENDAR.key})) FROM {irregular})"
        return (
            f"{_YEAR} = report_year AND (date_submitted_id <= {max_irregular_key}"
            " OR date_submitted_id BETWEEN report_year * 10000L AND report_year * 10000L + 9999)"
        )


def _get_dependencies(
    metric: Measure | cards.Card,
) -> tuple[Mapping[str, Measure], list[str]]:
    """Return a metric's underlying measures and, for a card, the attribute it ranks."""
    if isinstance(metric, Measure):
        return {"value": metric}, []
    measures = (
        cards.DEVELOPER_MEASURES
        if metric.separator is None
        else {"value": metric.basis}
    )
    return measures, [resolve_attribute(metric.candidate, resolve_roles())]


def _build_attribute_view(
    spark: SparkSession, database: str, attributes: Iterable[str]
) -> _Query:
    """Build the SQL equivalent of ``Star.describe`` for a database's fact table.

    Each dimension is grouped by its key so Spark knows the join cannot duplicate facts. Queries
    that do not use a dimension can then skip reading it.
    """
    required = resolve_dependencies(attributes, set(FACT_TYPES))
    lookup_cols = [name for name in required if name in ROLE_BY_COLUMN]
    sql = f"SELECT * FROM {database}.{FACT_TABLE}"
    types = dict(FACT_TYPES)
    for role in dict.fromkeys(ROLE_BY_COLUMN[name] for name in lookup_cols):
        table = role.dimension.table
        key = role.dimension.key
        normalize = col if role.dimension == CALENDAR else match_form
        cols = zip(role.dimension.columns, role.columns)
        dim_query = (
            _Query(spark, f"SELECT * FROM {database}.{table}", WAREHOUSE_TYPES[table])
            .select({role.key: col(key)})
            .select(
                {name: F.max(normalize(c)) for c, name in cols if name in required},
                [role.key],
            )
        )
        sql += f" LEFT JOIN ({dim_query.text}) USING ({role.key})"
        types |= dim_query.types
    view = _Query(spark, sql, types).select(
        {name: coalesce_unknown(name) for name in lookup_cols}
    )
    for name in (name for name in required if name in DERIVED_ATTRIBUTES):
        view = view.select({name: DERIVED_ATTRIBUTES[name].column()})
    return view


def _extract_column_sql(df: DataFrame) -> list[str]:
    """Return the SQL for each column of a DataFrame that is a single projection or aggregation."""
    aliases = df._jdf.queryExecution().analyzed().expressions()
    return [aliases.apply(n).child().sql() for n in range(aliases.size())]
