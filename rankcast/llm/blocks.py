"""Store the distinct texts of a corpus in blocks and find the hashes that occur more than once."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    sha2,
    struct,
    unhex,
)

from rankcast.llm.arrays import (
    to_binary_array,
    iter_chunk_slices,
    find,
    flatten,
    sizes_to_offsets,
    find_runs,
    mix64,
)
from rankcast.llm.corpus import (
    arrow_schema,
    join_one_row_per_key,
    row_key,
    settle,
    text_bytes,
)
from rankcast.operators.joins import skew_aware_join

BLOCK_BYTES = 2**22

# Target number of text bytes whose hashes are counted in one shard.
SHARD_TEXT_BYTES = 2**22
MAX_OCCURRENCE_COUNT = np.iinfo(np.uint16).max

OccurrenceLookup = Callable[[np.ndarray], np.ndarray]


class DistinctTexts(NamedTuple):
    """A deduplicated corpus, so that a group of exact duplicates is processed only once.

    `texts` has `block`, `number`, `first_id` and the bytes of `text`. Texts are numbered in order of their
    first row, whose id is `first_id`. `firsts` maps each `number` to that `row`, and `copies`
    maps every other distinct `row` to its `first_id`.
    """

    texts: DataFrame
    firsts: DataFrame
    copies: DataFrame
    n_bytes: int

    @classmethod
    def of(
        cls, documents: DataFrame, block_bytes: int = BLOCK_BYTES
    ) -> "DistinctTexts":
        digests = documents.select(
            row_key(),
            unhex(sha2(text_bytes(), 256)).alias("digest"),
            length(text_bytes()).alias("n_bytes"),
        )
        distinct_rows = settle(
            digests.groupBy("row", "digest", "n_bytes").agg(count("*").alias("repeats"))
        )
        grouped = distinct_rows.groupBy("digest", "n_bytes").agg(
            F.min(struct("row", "repeats")).alias("first")
        )
        first_rows = settle(
            grouped.orderBy(
                "first.row.unnamed", "first.row.doc_id", "first.row.text_hash"
            )
            .withColumn("number", monotonically_increasing_id())
            .withColumn("first_id", col("first.row.doc_id"))
        )
        n_texts, n_bytes = first_rows.selectExpr(
            "count(*)", "coalesce(sum(n_bytes), 0)"
        ).first()
        texts_per_block = max(1, block_bytes * n_texts // max(n_bytes, 1))
        first_row_keys = first_rows.select("first.*", "number", "first_id")
        texts = join_one_row_per_key(
            documents.select(row_key(), text_bytes()), first_row_keys, "row"
        ).drop("row")
        return cls(
            settle(
                texts.withColumn(
                    "block",
                    expr(f"monotonically_increasing_id() div {texts_per_block}"),
                )
            ),
            first_rows.select("first.row", "number"),
            skew_aware_join(distinct_rows, first_rows, ["digest"])
            .filter("row != first.row")
            .select("row", "first_id"),
            n_bytes,
        )

    def by_row(self, results: DataFrame) -> DataFrame:
        """Rekey results from each text's `number` to its first `row`, and append duplicates flagged `is_copy`."""
        duplicates = self.copies.withColumn("is_copy", lit(True))
        return (
            self.firsts.join(results, "number")
            .drop("number")
            .unionByName(duplicates, allowMissingColumns=True)
        )

    def map_with_occurrences(
        self,
        hash_fn: Callable[[pa.Array], np.ndarray],
        kernel: Callable[[pa.RecordBatch, OccurrenceLookup], Iterator[dict]],
        ddl: str,
    ) -> DataFrame:
        """Apply `kernel` to each block, passing a lookup of the corpus-wide occurrence counts of its hashes.

        Counts are capped at `MAX_OCCURRENCE_COUNT`. A block shuffles each distinct hash once, packed into ten
        bytes, and receives counts only for repeated hashes, so a hash found in every text is not a hot key.
        """
        schema = arrow_schema(ddl)

        def process_block(block: pa.Table, repeated_hashes: pa.Table) -> pa.Table:
            hashes, counts, _ = _unpack(repeated_hashes)
            order = np.argsort(hashes)
            hashes, counts = hashes[order], np.append(counts[order], 1)
            [texts] = block.combine_chunks().to_batches()

            def lookup_counts(query_hashes: np.ndarray) -> np.ndarray:
                # Look up hashes in ascending order for better cache locality.
                query_hashes, query_counts = mix64(query_hashes), np.empty(
                    len(query_hashes), counts.dtype
                )
                query_order = np.argsort(query_hashes)
                query_counts[query_order] = counts[
                    find(hashes, query_hashes[query_order])
                ]
                return query_counts

            results = kernel(texts, lookup_counts)
            return pa.Table.from_batches(
                [pa.record_batch(chunk).cast(schema) for chunk in results], schema
            )

        num_partitions = int(
            self.texts.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        repeats = settle(
            _find_repeated_hashes(
                self.texts,
                hash_fn,
                max(self.n_bytes // SHARD_TEXT_BYTES, 4 * num_partitions),
            )
        )
        return (
            self.texts.drop("first_id")
            .groupBy("block")
            .cogroup(repeats.groupBy("block"))
            .applyInArrow(process_block, ddl)
        )


def _find_repeated_hashes(
    texts: DataFrame, hash_fn: Callable[[pa.Array], np.ndarray], num_shards: int
) -> DataFrame:
    def count_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block_ids = batch["block"].to_numpy()
            for start, size in zip(*find_runs(block_ids)):
                block_texts = batch["text"].slice(start, size)
                chunk_hashes = [
                    hash_fn(block_texts[chunk])
                    for chunk in iter_chunk_slices(np.diff(flatten(block_texts)[1]))
                ]
                # Minimizers are biased toward small values, so rehash them to avoid skew in the first shards.
                hashes, counts = np.unique(
                    mix64(np.concatenate(chunk_hashes)), return_counts=True
                )
                shard_ids = (
                    (hashes >> np.uint64(32)) * np.uint64(num_shards) >> np.uint64(32)
                ).view(np.int64)
                shard_starts, shard_sizes = find_runs(shard_ids)
                key_cols = {
                    "shard": shard_ids[shard_starts],
                    "block": np.full(len(shard_starts), block_ids[start]),
                }
                yield pa.record_batch(
                    key_cols | _pack(hashes, counts, sizes_to_offsets(shard_sizes))
                )

    def merge_counts(shard: pa.Table) -> pa.Table:
        hashes, counts, offsets = _unpack(shard)
        _, inverse = np.unique(hashes, return_inverse=True)
        totals = np.bincount(inverse, counts)[inverse]
        offsets = sizes_to_offsets(totals > 1)[offsets]
        repeated_hashes = pa.table(
            {"block": shard["block"]}
            | _pack(hashes[totals > 1], totals[totals > 1], offsets)
        )
        return repeated_hashes.filter(np.diff(offsets) > 0)

    partial_counts = texts.select("block", "text").mapInArrow(
        count_hashes, "shard long, block long, hashes binary, counts binary"
    )
    return partial_counts.groupBy("shard").applyInArrow(
        merge_counts, "block long, hashes binary, counts binary"
    )


def _pack(hashes: np.ndarray, counts: np.ndarray, offsets: np.ndarray) -> dict:
    columns = {
        "hashes": hashes,
        "counts": np.minimum(counts, MAX_OCCURRENCE_COUNT).astype(np.uint16),
    }
    return {
        name: to_binary_array(values, offsets * values.itemsize)
        for name, values in columns.items()
    }


def _unpack(packed: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    hashes, offsets = flatten(packed["hashes"].combine_chunks())
    return (
        hashes.view(np.uint64),
        flatten(packed["counts"].combine_chunks())[0].view(np.uint16),
        offsets // 8,
    )
