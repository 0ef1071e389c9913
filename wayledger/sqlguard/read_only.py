"""Execution of accepted statements, restricted to read-only access to the wide table."""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, suppress
from threading import Event, Thread
from typing import NamedTuple
from uuid import uuid4

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, Row

from wayledger.operators.joins import union_all
from wayledger.operators.sizing import (
    estimate_size_bytes,
    repartition_if_small,
    fits_one_split,
    get_shuffle_partitions,
)
from wayledger.sqlguard.dialect import FUNCTIONS, VIEW, as_json, with_nulls_last
from wayledger.sqlguard.self_joins import with_weights
from wayledger.storage.store import ROWS, Version
from wayledger.storage.wide_table import WideTable

_BYTES_PER_PARTITION = 4 << 20
_TIME_ZONE_CONF = "spark.sql.session.timeZone"
_SESSION_SETTINGS = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.runSQLOnFiles": "false",
    "spark.sql.crossJoin.enabled": "false",
    # Let similar statements reuse compiled code regardless of their position in a job.
    "spark.sql.codegen.useIdInClassName": "false",
    # Parallelism comes from running statements concurrently, not from splitting small files.
    "spark.sql.files.minPartitionNum": "1",
}

# Plan nodes with side effects that a statement starting with SELECT or WITH can still parse to.
_SIDE_EFFECT_PATTERN = re.compile(
    r"^[ :+'-]*(?:InsertInto|MergeInto|UpdateTable|DeleteFrom|ScriptTransformation)",
    re.MULTILINE,
)

_SPARK_ERRORS = (PySparkException, Py4JJavaError)

_INTEGRAL_TYPES = ("byte", "short", "integer", "long")
_ROUNDING_PATTERN = re.compile(r"(?i)/|\bas (?:tiny|small|big)?int")
_LITERAL_PATTERN = re.compile(r"(`[^`]*`)|'[^']*'")
_CANCEL_RETRY_SECONDS = 0.2


class StatementOutcome(NamedTuple):
    """Execution status and result schema of a single statement."""

    request: int
    status: str
    error: str | None = None
    column_names: list[str] | None = None
    column_types: list[str] | None = None


class _StatementRejectedError(Exception):
    """Raised when a statement is valid SQL but is not allowed to run."""


class ReadOnlySession:
    """An isolated, thread-safe Spark session over one version of the wide table.

    With ``repartition``, a table that fits in one split is first repartitioned across all cores.
    A broadcast self-join then distributes the row pairs of a skewed key over many tasks.
    """

    def __init__(
        self,
        table: WideTable,
        version: Version,
        timeout_seconds: float | None,
        repartition: bool,
    ) -> None:
        self._timeout_seconds = timeout_seconds
        self._spark = spark = table.spark.newSession()
        table_df = table.read(ROWS, version)
        # On a small table, avoid the overhead of a large adaptive plan for thousands of statements.
        target_partitions = estimate_size_bytes(table_df) // _BYTES_PER_PARTITION + 1
        derived_settings = {
            "spark.sql.shuffle.partitions": min(
                get_shuffle_partitions(table_df), target_partitions
            ),
            "spark.sql.adaptive.enabled": not fits_one_split(table_df),
            _TIME_ZONE_CONF: table.spark.conf.get(_TIME_ZONE_CONF),
        }
        for name, value in (derived_settings | _SESSION_SETTINGS).items():
            spark.conf.set(name, value)
        for function in FUNCTIONS:
            spark.sql(f"CREATE TEMPORARY FUNCTION {function}")
        view_df = WideTable(spark, table.location).read(ROWS, version)
        (
            repartition_if_small(view_df, "booking_id") if repartition else view_df
        ).createTempView(VIEW)
        (self._relation,) = _get_leaf_relations(_get_resolved_plans(view_df))
        self._parser = spark._jsparkSession.sessionState().sqlParser()
        expressions = spark._jvm.org.apache.spark.sql.catalyst.expressions
        self._written_cast = expressions.Cast.USER_SPECIFIED_CAST()

    def write_replies(
        self, requests: Sequence[Row], output_dir: str
    ) -> list[StatementOutcome]:
        """Write each request's rows as JSON arrays under ``output_dir``, from the executors.

        All statements are submitted as one job. If it fails, each is retried individually to
        isolate the failure.
        """
        outcomes, responses = {}, {}
        for request in requests:
            try:
                result_df = self._resolve(request.statement)
                responses[request.request] = _format_response(result_df, request)
                names, types = map(list, zip(*result_df.dtypes))
                outcomes[request.request] = StatementOutcome(
                    request.request, "ok", None, names, types
                )
            except (_StatementRejectedError, *_SPARK_ERRORS) as error:
                outcomes[request.request] = _failure_outcome(request.request, error)
        if responses and self._write(list(responses.values()), output_dir):
            for request_id, response_df in responses.items():
                if error := self._write([response_df], output_dir):
                    outcomes[request_id] = _failure_outcome(request_id, error)
        return list(outcomes.values())

    def _resolve(self, statement: str) -> DataFrame:
        sql = with_nulls_last(statement)
        # Spark executes writes eagerly, so inspect the parsed plan before submitting the statement.
        parsed_plan = self._parser.parsePlan(sql).treeString()
        if _SIDE_EFFECT_PATTERN.search(parsed_plan):
            raise _StatementRejectedError("The statement would write or run a script.")
        if re.search(r"(?m)^[ :+'-]*Join Cross", parsed_plan):
            raise _StatementRejectedError(
                "A cross join would pair every booking with every other."
            )
        result_df = self._spark.sql(sql)
        plans = _get_resolved_plans(result_df)
        # The guard misses comma-joined tables, but the resolved plan includes every relation.
        if not all(map(self._relation.sameResult, _get_leaf_relations(plans))):
            raise _StatementRejectedError(f"Only {VIEW} may be read.")
        stripped_sql = _LITERAL_PATTERN.sub(r"\1", sql)
        if _ROUNDING_PATTERN.search(stripped_sql) and any(
            map(self._rounds_by_dialect, _iter_expressions(plans))
        ):
            raise _StatementRejectedError(
                "Dialects disagree on dividing whole numbers and on casting a fraction to one."
                " Cast to double, or apply round or floor first."
            )
        return self._without_pairs(sql, result_df)

    def _without_pairs(self, sql: str, result_df: DataFrame) -> DataFrame:
        """Rewrite an aggregate-only self-join as an equivalent weighted join, if possible."""
        if weighted_sql := with_weights(sql):
            with suppress(AnalysisException):
                optimized_df = self._spark.sql(weighted_sql).toDF(*result_df.columns)
                if optimized_df.dtypes == result_df.dtypes:
                    return optimized_df
        return result_df

    def _rounds_by_dialect(self, expression: JavaObject) -> bool:
        def is_integral(node: JavaObject) -> bool:
            return node.dataType().typeName() in _INTEGRAL_TYPES

        def is_implicit_cast_from_integral(node: JavaObject) -> bool:
            is_explicit = node.getTagValue(self._written_cast).isDefined()
            return (
                node.nodeName() == "Cast"
                and not is_explicit
                and is_integral(node.child())
            )

        if expression.nodeName() == "Cast" and is_integral(expression):
            source = expression.child()
            is_fractional = (
                source.dataType().typeName().startswith(("double", "float", "decimal"))
            )
            return is_fractional and not (
                source.nodeName() == "Round" and source.scale().sql() == "0"
            )
        operands = _seq_to_list(expression.children())
        return expression.nodeName() == "Divide" and all(
            map(is_implicit_cast_from_integral, operands)
        )

    def _write(self, responses: list[DataFrame], output_dir: str) -> Exception | None:
        try:
            with self._deadline():
                union_all(responses).write.parquet(f"{output_dir}/{uuid4().hex}")
        except (TimeoutError, *_SPARK_ERRORS) as error:
            return error
        return None

    @contextmanager
    def _deadline(self) -> Iterator[None]:
        """Cancel this thread's Spark jobs on timeout and raise ``TimeoutError``."""
        sc = self._spark.sparkContext
        tag = uuid4().hex
        finished = Event()
        timed_out = Event()

        def cancel_on_timeout() -> None:
            finished.wait(self._timeout_seconds)
            # The timeout may fire between two jobs of a query, so keep cancelling until it ends.
            while not finished.is_set():
                timed_out.set()
                sc.cancelJobsWithTag(tag)
                finished.wait(_CANCEL_RETRY_SECONDS)

        sc.addJobTag(tag)
        Thread(target=cancel_on_timeout, daemon=True).start()
        try:
            yield
        except _SPARK_ERRORS as error:
            if timed_out.is_set():
                raise TimeoutError(
                    f"No result within {self._timeout_seconds} seconds."
                ) from error
            raise
        finally:
            finished.set()
            sc.removeJobTag(tag)


def _format_response(result_df: DataFrame, request: Row) -> DataFrame:
    """Serialize the first ``max_rows`` rows as JSON, each with an ordering key and the request ID.

    The ID is a string literal because a numeric one would be inlined into the generated code.
    """
    column_names = [f"c{index}" for index in range(len(result_df.columns))]
    return (
        result_df.toDF(*column_names)
        .limit(request.max_rows)
        .selectExpr(
            f"'{request.request}' AS answers",
            "monotonically_increasing_id() AS place",
            f"'[' || concat_ws(', ', {', '.join(map(as_json, column_names))}) || ']' AS line",
        )
    )


def _failure_outcome(request_id: int, error: Exception) -> StatementOutcome:
    status = {_StatementRejectedError: "refused", TimeoutError: "timed_out"}.get(
        type(error), "failed"
    )
    return StatementOutcome(request_id, status, _first_line(error))


def _get_resolved_plans(df: DataFrame) -> list[JavaObject]:
    plan = df._jdf.queryExecution().analyzed()
    return [plan, *_seq_to_list(plan.subqueriesAll())]


def _get_leaf_relations(plans: list[JavaObject]) -> list[JavaObject]:
    """Return the leaf nodes of the plans, excluding inline data and CTE references."""
    leaves = [leaf for plan in plans for leaf in _seq_to_list(plan.collectLeaves())]
    ignored_nodes = (
        "OneRowRelation",
        "LocalRelation",
        "ResolvedInlineTable",
        "CTERelationRef",
    )
    return [leaf for leaf in leaves if leaf.nodeName() not in ignored_nodes]


def _iter_expressions(plans: list[JavaObject]) -> Iterator[JavaObject]:
    def traverse(nodes: list[JavaObject]) -> Iterator[JavaObject]:
        for node in nodes:
            yield node
            if node.nodeName() != "View":
                yield from traverse(_seq_to_list(node.children()))

    for plan_node in traverse(plans):
        yield from traverse(_seq_to_list(plan_node.expressions()))


def _seq_to_list(sequence: JavaObject) -> list[JavaObject]:
    return [sequence.apply(index) for index in range(sequence.size())]


def _first_line(error: Exception) -> str:
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return message.strip().partition("\n")[0]
