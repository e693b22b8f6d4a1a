"""Register Python callables as SQL table functions (UDTFs) and aggregate functions (UDAFs)."""

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def register_table_functions(
    spark: SparkSession, name: str, func: Callable[..., Iterable[tuple]], schema: str
) -> None:
    """Register UDTFs that return the tuples from ``func(*args)`` as rows of ``schema``.

    Apply one to each row of a table or stream with ``FROM t, LATERAL name(x)``. Like
    ``explode_outer``, ``<name>_outer`` emits nulls for a row that produces no output. Use it
    instead of ``LEFT JOIN LATERAL``, which Spark 4.1 runs as an inner join here. No shuffle is
    needed, and the output for one input row must fit in memory.
    """

    def register_udtf(udtf_name: str, default_rows: list[tuple]) -> None:
        class FlatMapUDTF:
            def eval(self, *args: Any) -> Iterator[tuple]:
                yield from list(func(*args)) or default_rows

        # With Arrow enabled, Spark would build a batch per input row, at several times the cost.
        udtf = F.udtf(FlatMapUDTF, returnType=schema, useArrow=False).asDeterministic()
        spark.udtf.register(udtf_name, udtf)

    register_udtf(name, [])
    register_udtf(f"{name}_outer", [(None,) * len(StructType.fromDDL(schema))])


def register_aggregate(
    spark: SparkSession, name: str, func: Callable[..., Any], return_type: str
) -> None:
    """Register an aggregate function that calls ``func`` with one Arrow array per argument.

    The arrays hold all of a group's values, including nulls, in no particular order. ``func``
    therefore needs no merge step, but a task must hold the largest group's arguments in both JVM
    and Python memory: about 16 bytes per row per numeric argument. Group by a window to bound
    memory use. Spark does not allow built-in aggregates in the same ``SELECT``.
    """

    def aggregate(*columns: pa.Array) -> Any:
        return func(*columns)

    spark.udf.register(name, F.arrow_udf(aggregate, return_type))
