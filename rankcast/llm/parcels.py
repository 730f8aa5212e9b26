"""Shuffle large numbers of small numeric records by packing them into binary parcels, one Spark row each.

The per-row overhead of sorting, storage and serialization far exceeds the cost of processing such a record.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rankcast.llm.arrays import (
    to_binary_array,
    flatten,
    sizes_to_offsets,
    ragged_indices,
    find_runs,
    mix64,
)
from rankcast.llm.corpus import arrow_schema
from rankcast.operators.partitions import repartition_by_keys

PARCEL_SCHEMA = "kind string, address long, sender long, records binary"

# Parquet is read in batches of a few thousand rows, so each row must stay small.
RECORDS_PER_PARCEL = 256


# Maximum destinations per hop. Beyond this, a sender's parcels would be nearly empty.
FAN_OUT = 2**11


class Route(NamedTuple):
    """A routing plan that reaches any of `shards` addresses in `hops` shuffles, also used for replies.

    Sending directly from every sender to every address creates a quadratic number of parcels. With many addresses,
    each sender instead targets a few intermediate shards (about `shards` in total), where records are repacked.
    """

    shards: int
    hops: int

    @classmethod
    def to(cls, shards: int) -> "Route":
        return cls(shards, next(hops for hops in count(1) if FAN_OUT**hops >= shards))

    def stops(self, addresses: np.ndarray, senders: np.ndarray, hop: int) -> np.ndarray:
        """Return each record's shard after `hop` hops.

        Each hop replaces one digit of the sender's hash with the same digit of the destination's hash.
        """
        if hop == self.hops:
            return addresses
        base = math.ceil(self.shards ** (1 / self.hops))
        dest_hash, sender_hash = (
            mix64(ids.astype(np.uint64)) % base**self.hops
            for ids in (addresses, senders)
        )
        return (sender_hash - sender_hash % base**hop + dest_hash % base**hop).view(
            np.int64
        )


DIRECT_ROUTE = Route(1, 1)


class RecordType:
    """The schema of one `kind` of record, given as a NumPy dtype per field.

    On multi-hop routes, each record carries its own address and sender, and the parcel's `sender` is null.
    """

    def __init__(self, kind: str, **fields: str):
        self.kind = kind
        self.layout = np.dtype(list(fields.items()))
        self.labelled = np.dtype([*fields.items(), ("address", "i8"), ("sender", "i8")])

    def among(self, parcels: DataFrame) -> DataFrame:
        return parcels.filter(col("kind") == self.kind)

    def batch(self, columns: dict | np.ndarray | pa.RecordBatch) -> pa.RecordBatch:
        """Select this record type's fields in schema order and cast them to their declared types."""
        return pa.record_batch(
            {
                name: np.asarray(columns[name], self.layout[name])
                for name in self.layout.names
            }
        )

    def pack(
        self,
        columns: dict | pa.RecordBatch,
        addresses: np.ndarray,
        sender: int,
        route: Route = DIRECT_ROUTE,
    ) -> dict:
        """Pack records into `PARCEL_SCHEMA` rows for their first hop. `sender` serves as the reply address."""
        records = np.empty(
            len(addresses), self.layout if route.hops == 1 else self.labelled
        )
        for name in self.layout.names:
            records[name] = columns[name]
        if route.hops == 1:
            return self._parcels(records, addresses, sender)
        records["address"], records["sender"] = addresses, sender
        return self._parcels(
            records, route.stops(addresses, records["sender"], 1), None
        )

    def repack(self, parcels: pa.Table, route: Route, hop: int) -> dict:
        """Repack an intermediate shard's records of this kind into `PARCEL_SCHEMA` rows for the given hop."""
        records = flatten(self._own(parcels)["records"].combine_chunks())[0].view(
            self.labelled
        )
        return self._parcels(
            records, route.stops(records["address"], records["sender"], hop), None
        )

    def unpack(self, parcels: pa.Table) -> pa.RecordBatch:
        """Unpack the records of this kind and add a `sender` column. All must have used the same route."""
        matching = self._own(parcels)
        data, offsets = flatten(matching["records"].combine_chunks())
        if matching["sender"].null_count:
            records = data.view(self.labelled)
            senders = records["sender"]
        else:
            records = data.view(self.layout)
            senders = np.repeat(
                matching["sender"].to_numpy(), np.diff(offsets) // self.layout.itemsize
            )
        return self.batch(records).append_column("sender", pa.array(senders))

    def _own(self, parcels: pa.Table) -> pa.Table:
        return parcels.filter(pc.equal(parcels["kind"], self.kind))

    def _parcels(
        self, records: np.ndarray, addresses: np.ndarray, sender: int | None
    ) -> dict:
        order = np.argsort(addresses, kind="stable")
        addresses = addresses[order]
        starts, sizes = find_runs(
            addresses, ragged_indices(find_runs(addresses)[1])[1] // RECORDS_PER_PARCEL
        )
        return {
            "kind": pa.repeat(self.kind, len(starts)),
            "address": addresses[starts],
            "sender": pa.repeat(pa.scalar(sender, pa.int64()), len(starts)),
            "records": to_binary_array(
                records.take(order).view(np.uint8),
                sizes_to_offsets(sizes) * records.itemsize,
            ),
        }


def route_parcels(
    parcels: DataFrame, route: Route, *record_types: RecordType
) -> DataFrame:
    """Shuffle parcels of the given record types through the route's intermediate hops, ready for `deliver`."""

    def repack(shard_parcels: pa.Table, hop: int) -> Iterator[dict]:
        return (
            record_type.repack(shard_parcels, route, hop)
            for record_type in record_types
        )

    for hop in range(2, route.hops + 1):
        parcels = deliver(parcels, partial(repack, hop=hop))
    return parcels


def deliver(
    parcels: DataFrame,
    kernel: Callable[[pa.Table], Iterator[dict]],
    ddl: str = PARCEL_SCHEMA,
) -> DataFrame:
    """Group parcels by address and apply `kernel` to each group, returning rows with schema `ddl`."""
    schema = arrow_schema(ddl)

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in kernel(pa.Table.from_batches(batches)):
            yield pa.record_batch(columns).cast(schema)

    return (
        repartition_by_keys(parcels, "address")
        .groupBy("address")
        .applyInArrow(apply_kernel, ddl)
    )
