"""Utilities for running NumPy code on Spark's Arrow batches and collecting size-bounded tables."""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

from castlake.functions.sql_text import identifier
from castlake.llm.arrays import CHUNK_BYTES, to_struct_array, iter_text_chunk_slices


def text_column(name: str = "text") -> Column:
    """Cast a column to string, which also handles untyped all-null columns."""
    return F.col(name).cast("string")


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def make_text_udf(
    schema: str, func: Callable[..., Mapping], chunk_bytes: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Build a struct-valued Arrow UDF from a function that returns one array per field.

    ``func`` receives Arrow arrays in chunks, sized by the text bytes in the first column.
    """
    struct_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(struct_type)

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        results = [
            to_struct_array(**func(*(column[chunk] for column in columns))).cast(
                arrow_type
            )
            for chunk in iter_text_chunk_slices(columns[0], chunk_bytes)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return F.arrow_udf(apply_in_chunks, struct_type)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as columns, replacing existing columns with the same names.

    Using a generator ensures the struct is evaluated once, even if downstream filters use its fields.
    """
    fields = F.inline(F.array(struct))
    return df.select(*columns_except(df, df.select(fields).columns), fields)


def columns_except(
    df: DataFrame, names: Sequence[str], within: str | None = None
) -> list[str]:
    """List the columns of ``df`` except ``names``, optionally qualified by the struct ``within``."""
    excluded = {name.lower() for name in names}
    prefix = f"{within}." if within else ""
    return [
        prefix + identifier(name) for name in df.columns if name.lower() not in excluded
    ]


def group_for_cogroup(df: DataFrame, *keys: str) -> GroupedData:
    """Re-alias the columns and group, avoiding ambiguity when cogroup inputs share lineage."""
    return df.toDF(*df.columns).groupBy(*keys)


class PortableBroadcast:
    """A cloudpickled broadcast variable that, unlike a plain one, includes its value's class code."""

    def __init__(self, spark: SparkSession, value):
        self._pickled = spark.sparkContext.broadcast(cloudpickle.dumps(value))
        self._value = None

    def get(self):
        if self._value is None:
            self._value = cloudpickle.loads(self._pickled.value)
        return self._value


def collect_in_chunks(
    df: DataFrame, row_bytes: Column, max_bytes: int
) -> Iterator[pa.Table]:
    """Lazily collect a DataFrame of distinct rows as one or more hash-partitioned Arrow tables.

    Chunk sizes are checked before collecting: each holds at most ``max_bytes``, excluding its
    largest row. The input is scanned multiple times.
    """
    num_chunks = 1
    while True:
        chunk_id = F.pmod(F.xxhash64(*df.columns), F.lit(num_chunks))
        sizes_df = df.groupBy(chunk_id).agg(
            (F.sum(row_bytes) - F.max(row_bytes)).alias("bytes")
        )
        largest_chunk_bytes = sizes_df.agg(F.max("bytes")).first()[0] or 0
        if largest_chunk_bytes <= max_bytes:
            return (
                df.where(chunk_id == index).toArrow() for index in range(num_chunks)
            )
        num_chunks = math.ceil(1.1 * num_chunks * largest_chunk_bytes / max_bytes)
