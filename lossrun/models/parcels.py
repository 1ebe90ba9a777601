"""Pack rows with the same destination cell into one compressed message for shuffling.

A message holds its destination ``cell``, its requester id (``asker``) and its row count (``size``).
Columnar data compresses far better than individual rows, and Spark has fewer records to sort.
"""

import numpy as np
import pyarrow as pa

MESSAGE_SCHEMA = "cell int, asker long, size long, rows binary"
NO_REQUESTER = -1

_ARROW_SCHEMA = pa.schema(
    {"cell": "int32", "asker": "int64", "size": "int64", "rows": "binary"}
)


def pack(table: pa.Table) -> bytes:
    """Serialize a table as a zstd-compressed Arrow IPC stream."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def unpack(packed: pa.BinaryScalar) -> pa.Table:
    """Deserialize a table serialized by ``pack``."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(packed.as_buffer(), options=options).read_all()


def pack_messages(
    table: pa.Table,
    row_indices: np.ndarray,
    cell_ids: np.ndarray,
    requester_ids: np.ndarray | int = NO_REQUESTER,
) -> pa.Table:
    """Pack the selected rows into one message per cell and requester, preserving table order."""
    requester_ids = np.broadcast_to(requester_ids, len(row_indices))
    order = np.lexsort((row_indices, requester_ids, cell_ids))
    boundaries = (
        np.flatnonzero(np.diff(cell_ids[order]) | np.diff(requester_ids[order])) + 1
    )
    table = table.combine_chunks()
    messages = (
        (
            cell_ids[group[0]],
            requester_ids[group[0]],
            len(group),
            pack(table.take(row_indices[group])),
        )
        for group in np.split(order, boundaries)
        if len(group)
    )
    return pa.Table.from_pylist(
        [dict(zip(_ARROW_SCHEMA.names, message)) for message in messages], _ARROW_SCHEMA
    )


def unpack_messages(messages: pa.Table) -> pa.Table:
    """Unpack one or more messages into a single table, filling missing columns with nulls."""
    tables = [unpack(packed) for packed in messages["rows"]]
    return pa.concat_tables(tables, promote_options="default").combine_chunks()


def get_requester_ids(messages: pa.Table) -> np.ndarray:
    """Return the requester id (``asker``) of each row returned by ``unpack_messages``."""
    return np.repeat(messages["asker"].to_numpy(), messages["size"].to_numpy())
