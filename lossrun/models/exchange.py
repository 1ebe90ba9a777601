"""Look up one value per point from other blocks without shuffling a row per point.

Ids are assigned to buckets (the ``shelf`` column) by modulo. A block sends each bucket one message
with its own values and one with the ids it requests, and receives one reply. Ids are sorted and
delta-encoded.
"""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lossrun.models.parcels import NO_REQUESTER
from lossrun.scale.memory import releases_memory

_MESSAGE_SCHEMA = "shelf int, asker long, ids binary, values binary"
_MESSAGE_ARROW_SCHEMA = pa.schema(
    {"shelf": "int32", "asker": "int64", "ids": "binary", "values": "binary"}
)


def fetch_values(
    requested_ids: DataFrame, lookup: DataFrame, num_buckets: int
) -> DataFrame:
    """Look up the ids in each ``block``'s ``others``, returning replies keyed by ``asker`` block.

    Every requested id must appear in the ``ids`` of ``lookup``, which supplies their ``values``.
    """

    @releases_memory
    def encode_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for requester, ids, values in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            ids, values = ids.values.to_numpy(), values.values.to_numpy()
            order = np.lexsort((ids, ids % num_buckets))
            buckets = np.split(
                order, np.flatnonzero(np.diff(ids[order] % num_buckets)) + 1
            )
            messages = [
                {
                    "shelf": ids[indices[0]] % num_buckets,
                    "asker": requester.as_py(),
                    "ids": _pack(np.diff(ids[indices], prepend=0)),
                    "values": _pack(values[indices]) if len(values) else None,
                }
                for indices in buckets
                if len(indices)
            ]
            yield pa.RecordBatch.from_pylist(messages, _MESSAGE_ARROW_SCHEMA)

    @releases_memory
    def build_replies(messages: pa.Table) -> pa.Table:
        is_data = messages["asker"].to_numpy() == NO_REQUESTER
        entries = decode_replies(messages.filter(is_data))
        requests = messages.filter(~is_data)
        ids, values = (column.to_numpy() for column in entries.sort_by("id").columns)
        payloads = [
            _pack(values[np.searchsorted(ids, _unpack_ids(packed))])
            for packed in requests["ids"]
        ]
        return requests.drop_columns("values").append_column(
            "values", pa.array(payloads, pa.binary())
        )

    data_rows = lookup.selectExpr(f"{NO_REQUESTER}L AS asker", "ids", "values")
    request_rows = requested_ids.selectExpr(
        "block", "others", "CAST(array() AS array<double>)"
    )
    messages = data_rows.union(request_rows).mapInArrow(
        encode_messages, _MESSAGE_SCHEMA
    )
    return (
        messages.repartitionById(num_buckets, "shelf")
        .groupBy("shelf")
        .applyInArrow(build_replies, _MESSAGE_SCHEMA)
    )


def decode_replies(messages: pa.Table) -> pa.Table:
    """Decode any number of replies into ``(id, value)`` rows."""
    ids = pa.chunked_array(list(map(_unpack_ids, messages["ids"])), pa.int64())
    values = [_unpack(packed).view(np.float64) for packed in messages["values"]]
    return pa.table({"id": ids, "value": pa.chunked_array(values, pa.float64())})


def _pack(numbers: np.ndarray) -> bytes:
    """Compress 8-byte numbers, byte-shuffling first to group the repetitive high bytes."""
    return zlib.compress(numbers.view(np.uint8).reshape(-1, 8).T.tobytes(), level=1)


def _unpack(packed: pa.BinaryScalar) -> np.ndarray:
    return (
        np.frombuffer(zlib.decompress(packed.as_buffer()), np.uint8)
        .reshape(8, -1)
        .T.ravel()
    )


def _unpack_ids(packed: pa.BinaryScalar) -> np.ndarray:
    return _unpack(packed).view(np.int64).cumsum()
