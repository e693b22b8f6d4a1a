"""Run user-defined Spark SQL on streams and write the results to catalog tables.

A statement reads a catalog table as a stream with ``STREAM(name)``, or a streaming view by name.
Append-only results, such as closed windows, are appended to a table. Updating aggregates are
published as a changelog.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from threading import Lock
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.operators.changelog import DELETE, RETRACT, derive_changes
from clicktide.sinks.batches import BatchFolder
from clicktide.sinks.catalog import add_batch_partitions, register_batch_table, quoted
from clicktide.streaming.jobs import StreamJob, append_to_table, drain
from clicktide.streaming.keyed import compute_key_updates

# Stops concurrently starting jobs from replacing a temp view between its registration and its use.
_view_lock = Lock()


def query_views(
    spark: SparkSession,
    statement: str,
    views: Mapping[str, DataFrame],
    **parameters: Any,
) -> DataFrame:
    """Register streaming or batch DataFrames as temporary views and run a statement over them."""
    with _view_lock:
        for name, df in views.items():
            df.createOrReplaceTempView(name)
        return spark.sql(statement, args=parameters or None)


def insert_final_rows(df: DataFrame, table: str, target: str) -> StreamJob:
    """Append a streaming query's rows to a catalog table with exactly-once semantics.

    The statement's ``WATERMARK <time> DELAY OF <interval>`` clause determines when windows close.
    The watermark advances after each micro-batch and is checkpointed with the open windows. Late
    rows for closed windows are dropped, and reaching the end of the input does not close windows.
    """
    table_dtypes = df.sparkSession.table(table).dtypes
    if df.dtypes != table_dtypes:
        raise ValueError(
            f"{table} has the columns {table_dtypes}, but the statement {df.dtypes}"
        )
    # Windows close in a no-data micro-batch, which must be in the run that advanced the watermark.
    settings = {"spark.sql.streaming.noDataMicroBatches.enabled": "true"}
    return append_to_table(df, table, target).with_settings(settings)


def maintain_materialized_view(
    agg_df: DataFrame, key: Sequence[str], name: str, target: str, having: str = "true"
) -> StreamJob:
    """Materialize a streaming aggregate as ``name``; ``read`` returns the changelog by ``batch``.

    ``key`` names the result's grouping columns. Each micro-batch adds a partition to the catalog
    table ``<name>_changes``, with an ``op`` per row: an insert for a new key, or a retraction and
    an update for a key whose values changed. ``name`` is a catalog view of each key's latest
    change, so writes are incremental and readers see only complete batches.

    New values come from Spark's update mode, and previously published ones from the state store.
    Update mode never emits deletes, so the statement must end in its ``GROUP BY``. Pass any filter
    on the result's columns as ``having``; a row that no longer satisfies it is deleted.
    """
    _validate_grouping_key(agg_df, key)
    spark = agg_df.sparkSession
    table = f"{name}_changes"
    flagged_df = agg_df.withColumn("_is_present", F.expr(having))
    updates = compute_key_updates(flagged_df, key, lambda _, new: new)
    for image in ("before", "after"):
        image_if_present = F.when(F.col(image)["_is_present"], F.col(image))
        updates = updates.withColumn(image, image_if_present)
    changes = derive_changes(updates).select("op", *agg_df.columns)

    output = BatchFolder(spark, f"{target}/changes")
    register_batch_table(table, changes.schema, output)
    keys, columns = (", ".join(map(quoted, names)) for names in (key, agg_df.columns))
    spark.sql(f"""
        CREATE OR REPLACE VIEW {name} AS
        SELECT {columns}
        FROM (SELECT newest.*
              FROM (SELECT max_by(struct(op, {columns}), batch) AS newest
                    FROM {table} WHERE op <> '{RETRACT}' {f"GROUP BY {keys}" if key else ""}))
        WHERE op <> '{DELETE}'""")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if output.has(batch_id):
            drain(batch_df)
        output.commit(batch_df, batch_id)
        add_batch_partitions(table, output, [batch_id])

    writer = changes.writeStream.outputMode("update").foreachBatch(write_batch)
    # Spark guards against a chained stateful operator dropping late updates; this one ignores time.
    settings = {
        "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false"
    }
    return StreamJob(
        spark, writer, target, lambda: output.read(with_batch=True), settings
    )


def _validate_grouping_key(agg_df: DataFrame, key: Sequence[str]) -> None:
    """Check ``key`` against the GROUP BY; a mismatch retracts the wrong row or leaves a stale one."""
    plan = agg_df.select(*map(quoted, key))._jdf.queryExecution().analyzed()
    exprs = _scala_seq_to_list(plan.output())
    while plan.nodeName() in ("Project", "SubqueryAlias", "View", "WithCTE"):
        if plan.nodeName() == "Project":
            exprs = _resolve_source_expressions(exprs, plan.projectList())
        plan = plan.children().last()
    if plan.nodeName() != "Aggregate":
        raise ValueError(
            f"the statement must end in its GROUP BY, not in a {plan.nodeName()}"
        )
    exprs = _resolve_source_expressions(exprs, plan.aggregateExpressions())
    if any(expr.nodeName() == "AggregateExpression" for expr in exprs):
        raise ValueError("the key must not hold an aggregated value")
    groupings = _scala_seq_to_list(plan.groupingExpressions())
    if len(key) < len(groupings) or not all(
        any(map(g.semanticEquals, exprs)) for g in groupings
    ):
        raise ValueError(
            "the key must name a result column for each grouping expression"
        )


def _resolve_source_expressions(exprs: Iterable, columns: Any) -> list:
    """Return all subexpressions of the plan node's ``columns`` that ``exprs`` reference."""
    referenced_ids = {
        expr.exprId().id() for expr in exprs if expr.nodeName() == "AttributeReference"
    }
    return list(
        _walk_expressions(
            column
            for column in _scala_seq_to_list(columns)
            if column.exprId().id() in referenced_ids
        )
    )


def _walk_expressions(exprs: Iterable) -> Iterator:
    for expr in exprs:
        yield expr
        yield from _walk_expressions(_scala_seq_to_list(expr.children()))


def _scala_seq_to_list(sequence: Any) -> list:
    return [sequence.apply(i) for i in range(sequence.size())]
