import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from rankcast.llm import parcels
from rankcast.llm.parcels import RecordType, Route

NOTE_RECORDS = RecordType("note", origin="i8", goal="i4")


def split_by_address(packed_batches):
    table = pa.Table.from_batches(map(pa.record_batch, packed_batches)).combine_chunks()
    return [
        table.filter(pc.equal(table["address"], address))
        for address in pc.unique(table["address"])
    ]


@pytest.mark.parametrize("size, hops", [(6, 1), (30, 2), (200, 3)])
def test_all_to_all_shuffle_delivers_records_with_bounded_fan_out(
    monkeypatch, size, hops
):
    monkeypatch.setattr(parcels, "FAN_OUT", 6)
    route = Route.to(size)
    destinations = np.arange(size)
    partitions = split_by_address(
        NOTE_RECORDS.pack(
            {"origin": sender, "goal": destinations}, destinations, sender, route
        )
        for sender in range(size)
    )
    packed_row_counts = [sum(map(len, partitions))]
    for hop in range(2, route.hops + 1):
        assert (
            max(len(NOTE_RECORDS.unpack(partition)) for partition in partitions)
            <= 4 * size
        )
        partitions = split_by_address(
            NOTE_RECORDS.repack(partition, route, hop) for partition in partitions
        )
        packed_row_counts.append(sum(map(len, partitions)))
    assert (
        len(packed_row_counts) == hops
        and max(packed_row_counts) <= 7 * size
        and len(partitions) == size
    )
    for partition in partitions:
        received_records = NOTE_RECORDS.unpack(partition).sort_by("origin").to_pylist()
        assert received_records == [
            {
                "origin": sender,
                "goal": partition["address"][0].as_py(),
                "sender": sender,
            }
            for sender in range(size)
        ]
