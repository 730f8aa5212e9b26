"""Shared corpus schema conventions, and helpers for joining operator results back to documents.

A corpus has `doc_id` and `text` columns, plus any others. Operators work on their own narrow DataFrames
and join the results to the input at the end. A result column overwrites an input column of the same name;
no other name collisions are possible.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from rankcast.llm.arrays import CHUNK_BYTES, iter_chunk_slices, rebatch_by_key
from rankcast.operators.joins import skew_aware_join
from rankcast.operators.partitions import repartition_by_keys
from rankcast.sources.storage import (
    materialize,
    create_scratch_folder,
    scratch_scope,
    store,
)

# zstd makes stored text a third smaller. Without eager cleanup, shuffle files remain until the next GC.
MATERIALIZE_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def text_bytes() -> Column:
    return text_or_empty().cast("binary").alias("text")


def row_key() -> Column:
    """Build a row key that sorts by `doc_id`, nulls last, with ties broken by text hash.

    Duplicate texts with different ids get different keys, which avoids join skew. Only duplicate rows share a key.
    """
    fields = (
        col("doc_id").isNull().alias("unnamed"),
        "doc_id",
        xxhash64(text_or_empty()).alias("text_hash"),
    )
    return struct(*fields).alias("row")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` references it for each array element."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def settle(df: DataFrame) -> DataFrame:
    """Materialize `df` to a scratch table on shared storage and clean up its upstream shuffle files."""
    with _temporary_conf(df.sparkSession, MATERIALIZE_CONF):
        return materialize(df)


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build_df`, then delete the larger intermediate scratch tables it created."""
    path = f"{create_scratch_folder(spark)}/findings"
    with scratch_scope(spark), _temporary_conf(spark, MATERIALIZE_CONF):
        return store(build_df(), path)


@contextmanager
def _temporary_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def unique_column_name(df: DataFrame, prefix: str) -> str:
    """Generate a temporary column name that is not a substring of any column name in `df`."""
    existing_names = " ".join(df.columns).lower()
    return next(
        name
        for suffix in count()
        if (name := f"_{prefix}{suffix}") not in existing_names
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of `struct_col` as top-level columns."""
    name = unique_column_name(df, "result")
    packed = df.withColumn(name, struct_col)
    return packed.withColumns(
        {field: col(name)[field] for field in packed.schema[name].dataType.names}
    ).drop(name)


def join_findings(
    documents: DataFrame, findings: DataFrame, build_result: Callable[[Column], Column]
) -> DataFrame:
    """Left join `findings` on the row key and add the fields of the struct returned by `build_result`.

    `findings` must be unique on `row`. `build_result` receives the matching row as a struct, or null if unmatched.
    """
    join_key = unique_column_name(documents, "row")
    finding_col = unique_column_name(documents, "found")
    packed = findings.select(
        col("row").alias(join_key),
        struct(*findings.drop("row").columns).alias(finding_col),
    )
    # Never broadcast findings: they grow with the corpus and take 20x their file size in memory.
    joined = skew_aware_join(
        documents.withColumn(join_key, row_key()),
        packed.hint("merge"),
        [join_key],
        "left",
    )
    return with_struct_fields(joined, build_result(col(finding_col))).drop(
        join_key, finding_col
    )


def join_one_row_per_key(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Join each row of `keys_df` to one matching row of `df`. `keys_df.repeats` is the key's row count in `df`."""
    joined = skew_aware_join(df, keys_df.where("repeats = 1").drop("repeats"), [key])
    duplicates = keys_df.where("repeats > 1").drop("repeats")
    return (
        joined
        if duplicates.isEmpty()
        else joined.union(skew_aware_join(df, duplicates, [key]).dropDuplicates([key]))
    )


def _value_lengths(values: pa.Array):
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy()


def apply_chunked_udf(
    kernel: Callable[..., pa.Array],
    ddl: str,
    *columns: Column,
    chunk_size: int = CHUNK_BYTES,
) -> Column:
    """Apply `kernel` as a scalar Arrow UDF, chunking its input by the size of the first column's values."""
    arrow_type = to_arrow_type(DataType.fromDDL(ddl))

    def apply(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch if isinstance(batch, tuple) else (batch,)
            for chunk_slice in iter_chunk_slices(_value_lengths(arrays[0]), chunk_size):
                yield kernel(*(array[chunk_slice] for array in arrays)).cast(arrow_type)
        _release_memory()

    return arrow_udf(apply, ddl)(*columns)


def map_chunks(
    df: DataFrame, kernel: Callable[[pa.RecordBatch], dict], ddl: str | StructType
) -> DataFrame:
    """Apply `kernel` to chunks of `df` sized by `text` length. `kernel` returns named columns with any row count."""
    schema = arrow_schema(ddl)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_slice in iter_chunk_slices(_value_lengths(batch["text"])):
                yield pa.record_batch(kernel(batch[chunk_slice])).cast(schema)
        _release_memory()

    return df.mapInArrow(apply, ddl)


def map_groups(
    df: DataFrame, key: str, kernel: Callable[[pa.RecordBatch], dict], ddl: str
) -> DataFrame:
    """Apply `kernel` to batches of complete groups sorted by `key`. Like `applyInArrow`, but for many small groups."""
    schema = arrow_schema(ddl)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, key):
            yield pa.record_batch(kernel(batch)).cast(schema)
        _release_memory()

    return repartition_by_keys(df, key).sortWithinPartitions(key).mapInArrow(apply, ddl)


def _release_memory() -> None:
    """Release unused Arrow memory. Workers outlive their tasks, and the executor's next stage needs the memory."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def arrow_schema(ddl: str | StructType) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl) if isinstance(ddl, str) else ddl)


def get_keyed_texts(documents: DataFrame) -> tuple[DataFrame, str]:
    """Return a DataFrame of `row` and `text`, and the DDL of `row` for use in output schemas."""
    texts = documents.select(row_key(), text_bytes())
    return texts, f"row {texts.schema['row'].dataType.simpleString()}"
