"""Shuffle large numbers of small integer records as compressed packets instead of rows.

*Records* are a list of unsigned 64-bit columns. They are routed between *nodes*: logical
partitions, numbered from 0, that are each sized for roughly one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spectadeck.llm.arrays import is_run_start
from spectadeck.llm.planes import compress_column, decompress_column
from spectadeck.llm.tasks import Columns, map_groups, map_partitions, iter_rows

Records = Sequence[np.ndarray]

PACKED_RECORDS_TYPE = "array<binary>"
_PACKET_SCHEMA = f"node long, records {PACKED_RECORDS_TYPE}"


class RoutedRecords(NamedTuple):
    """Records paired with the target node of each."""

    targets: np.ndarray
    records: Records


def pack_records(records: Records) -> list[bytes]:
    return [compress_column(column) for column in records]


def unpack(packed: list[bytes]) -> Records:
    return [decompress_column(column, np.uint64) for column in packed]


class ShuffleNetwork(NamedTuple):
    """A multi-stage shuffle across `nodes` nodes.

    In an all-to-all shuffle of a million nodes, each packet would hold a single record. Instead, a
    node writes at most `fan_out` packets, and routing takes one shuffle per base-`fan_out` digit
    of the target node.
    """

    nodes: int
    fan_out: int = 128

    def send(
        self, df: DataFrame, route_fn: Callable[[dict[str, Any]], RoutedRecords]
    ) -> DataFrame:
        """Apply `route_fn` to each row and return the routed packets. Requires a `node` column."""

        def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for row in iter_rows(batches):
                yield _encode_packets(self._strides()[0], row["node"], route_fn(row))

        return self._relay(map_partitions(df, encode_partition, _PACKET_SCHEMA))

    def reply(
        self, packets: DataFrame, reply_fn: Callable[[int, Records], RoutedRecords]
    ) -> DataFrame:
        """Apply `reply_fn` to all records each node received and return the routed reply packets."""

        def encode_reply(node: int, records: Records) -> Columns:
            return _encode_packets(self._strides()[0], node, reply_fn(node, records))

        return self._relay(self.receive(packets, encode_reply, _PACKET_SCHEMA))

    def receive(
        self,
        packets: DataFrame,
        process_fn: Callable[[int, Records], Columns],
        schema: str,
    ) -> DataFrame:
        """Apply `process_fn` to each node and all the records it received, in arbitrary order."""

        def process_group(group: pa.Table) -> Columns:
            node, routed = _decode_packets(group)
            return process_fn(node, routed.records)

        return map_groups(packets, ["node"], process_group, schema)

    def _strides(self) -> list[int]:
        strides = [1]
        while strides[0] * self.fan_out < self.nodes:
            strides.insert(0, strides[0] * self.fan_out)
        return strides

    def _relay(self, packets: DataFrame) -> DataFrame:
        for stride in self._strides()[1:]:
            packets = map_groups(
                packets, ["node"], partial(_forward_packets, stride), _PACKET_SCHEMA
            )
        return packets


def _encode_packets(stride: int, node: int, routed: RoutedRecords) -> Columns:
    """Build one packet per next hop, which has the target's high digits and `node`'s low digits."""
    targets = routed.targets.astype(np.int64)
    prefixes = targets // stride
    order = np.argsort(prefixes.astype(np.uint16), kind="stable")
    offsets = np.append(np.flatnonzero(is_run_start(prefixes[order])), len(order))
    columns = (column[order] for column in (targets, *routed.records))
    packed = [
        pack_records([column[start:end] for start, end in pairwise(offsets)])
        for column in columns
    ]
    return {
        "node": prefixes[order[offsets[:-1]]] * stride + node % stride,
        "records": [*zip(*packed)],
    }


def _decode_packets(group: pa.Table) -> tuple[int, RoutedRecords]:
    targets, *records = map(
        np.concatenate, map(unpack, zip(*group["records"].to_pylist()))
    )
    return group["node"][0].as_py(), RoutedRecords(targets, records)


def _forward_packets(stride: int, group: pa.Table) -> Columns:
    return _encode_packets(stride, *_decode_packets(group))
