"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from fibregrade.llm.arrays import slices
from fibregrade.sources.scratch import materialize

# Takes equal-length Arrow arrays and returns one column of that length per output schema field.
Kernel = Callable[..., Sequence]

BROADCAST_ROWS = 1_000_000


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def columns_except(rows: DataFrame, names: Sequence[str]) -> list[Column]:
    excluded = {name.lower() for name in names}
    return [quoted_col(name) for name in rows.columns if name.lower() not in excluded]


def unique_column_name(rows: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {name.lower() for name in rows.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def sanitize_text(name: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(quoted_col(name).cast("string"), F.lit("")))


def with_kernel_columns(
    rows: DataFrame, kernel: Kernel, schema: str, *inputs: Column
) -> DataFrame:
    """Add the columns that `kernel` computes from `inputs`, replacing any with the same names.

    Only the input columns are serialized to Python, where they are processed in bounded-size slices.
    """
    output_schema = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(output_schema))

    def apply_kernel(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in slices(*arrays):
                results = kernel(*(array[row_slice] for array in arrays))
                outputs = [
                    pa.array(v, f.type)
                    for v, f in zip(results, arrow_fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(outputs, fields=arrow_fields)

    result_struct = F.arrow_udf(apply_kernel, output_schema)(*inputs)
    # The `inline` generator blocks filter pushdown, which could make Spark run the kernel twice.
    return rows.select(
        *columns_except(rows, output_schema.names), F.inline(F.array(result_struct))
    )


def left_join_as_struct(
    rows: DataFrame, key: Column, lookup_df: DataFrame, output_col: str
) -> DataFrame:
    """Left-join `lookup_df`, which must be unique on its `key` column, as the struct `output_col`.

    Struct join keys match even when their fields are null. The lookup table grows with the input,
    so this uses a shuffle hash join instead of a broadcast: wide rows are shuffled but never sorted.
    """
    struct_df = lookup_df.select(F.struct("*").alias(output_col)).hint("shuffle_hash")
    return rows.join(struct_df, key == quoted_col(output_col)["key"], "left")


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize narrow, fixed-width rows and add a broadcast hint if the row count is small."""
    materialized_df = materialize(rows)
    return (
        F.broadcast(materialized_df)
        if materialized_df.count() <= BROADCAST_ROWS
        else materialized_df
    )


class _PickleByValueWrapper:
    """A wrapper that unpickles as the wrapped object, even where its class cannot be imported."""

    def __init__(self, value: object) -> None:
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size. Each Python worker loads it once for all its tasks."""
    return spark.sparkContext.broadcast(_PickleByValueWrapper(model))
