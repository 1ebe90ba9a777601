"""Exact k-nearest-neighbour search over all claims as a partitioned join (after Lu et al., 2012).

1. The feature space is partitioned into cells with a bounded number of points, and each point is
   assigned to its home cell.
2. Each point gets a search radius from its nearest neighbours in that cell, and is sent as a query
   to every other cell that intersects the radius.
3. Each cell replies to a requesting cell with the local points that are nearest to any of its
   queries. The home cell then has all the neighbours of its points and builds the neighbour lists.

Points are shuffled in packed messages; point pairs and neighbour lists are never shuffled. Every
step reuses the one shuffle that partitioned the points by home cell. Queries are sent at half
precision and replies allow for the rounding error; all reported distances use full precision.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from lossrun.models import parcels
from lossrun.models.boxes import (
    MAX_CANDIDATES,
    QUERIES_PER_PASS,
    BoxTree,
    euclidean_distances,
)
from lossrun.models.cells import MAX_CELL_POINTS, MAX_CELLS_PER_TASK, Cells
from lossrun.models.points import as_matrix
from lossrun.scale.bloom import BloomFilter
from lossrun.scale.joins import adaptive_lookup_join
from lossrun.scale.memory import releases_memory
from lossrun.scale.repeats import split_duplicate_candidates
from lossrun.session import shuffle_partitions
from lossrun.sources.scratch import materialize

# Sentinel radius for a point that is a candidate neighbour but not a query.
_NOT_ASKING = -1.0

_TIE_BREAKERS = ("claim_id", "id")
_NEIGHBOUR = pa.struct({"distance": pa.float64(), "id": pa.int64()})
_LISTS = pa.schema(
    {"id": pa.int64(), "cell": pa.int32(), "neighbours": pa.list_(_NEIGHBOUR)}
)


@dataclass(frozen=True)
class PointIndex:
    """Spatial index of materialized ``(id, claim_id, point)`` rows and their cells.

    Distance ties are broken by the lowest ``claim_id``, then the lowest ``id``.
    """

    points: DataFrame
    count: int
    cells: Cells

    @classmethod
    def build(
        cls, claims: DataFrame, k: int, cell_points: int | None = None
    ) -> "PointIndex":
        """Index claims by their ``point`` column, for searches of up to ``k`` neighbours."""
        return cls.over(materialize_points(claims), k, cell_points)

    @classmethod
    def over(
        cls, points_df: DataFrame, k: int, cell_points: int | None = None
    ) -> "PointIndex":
        """Build an index on the output of ``materialize_points`` without copying it.

        Only the first ``k + 1`` duplicates of a point can be neighbours, so all further duplicates
        are excluded from the search. ``spread`` gives them the results of an indexed duplicate.
        """
        duplicate_candidates, remaining = split_duplicate_candidates(
            points_df, ["point"], more_than=k
        )
        point_window = Window.partitionBy(F.xxhash64("point"), "point").orderBy(
            "claim_id"
        )
        capped_duplicates = (
            duplicate_candidates.withColumn("copy", F.row_number().over(point_window))
            .filter(F.col("copy") <= k + 1)
            .select(*points_df.columns, (F.col("copy") > k).alias("is_last_copy"))
        )
        points = materialize(capped_duplicates).union(
            remaining.withColumn("is_last_copy", F.lit(False))
        )
        count = points.count()
        return cls(points, count, Cells.fit(points, count, cell_points))

    def nearest(self, k: int, unless_within: float | None = None) -> DataFrame:
        """Return ``(id, cell, neighbours)`` with up to ``k`` ``(distance, id)``, nearest first.

        ``unless_within`` limits the search to that distance and omits points already known to have
        ``k`` neighbours within it. Rows of the same cell are contiguous in the output.
        """
        cells = self.cells

        @releases_memory
        def route_queries(own: pa.Table) -> pa.Table:
            points = _unpack_cell_points(own).select(["point"])
            queries, radii = _reduce_precision(
                points, compute_search_radii(points, k, unless_within)
            )
            return build_query_messages(queries, radii, own["cell"][0].as_py(), cells)

        @releases_memory
        def answer_queries(own: pa.Table, messages: pa.Table) -> pa.Table:
            if not len(own):
                return messages[:0]
            radii, query_messages = split_query_messages(messages)
            return pa.concat_tables(
                [
                    radii,
                    _build_reply_messages(
                        _unpack_cell_points(own), query_messages, cells, k
                    ),
                ]
            )

        @releases_memory
        def search(own: pa.Table, messages: pa.Table) -> pa.Table:
            radii, replies = split_query_messages(messages)
            candidates = _unpack_cell_points(own).append_column(
                "radius", parcels.unpack_messages(radii)["radius"]
            )
            candidates = candidates.take(
                BoxTree(as_matrix(candidates["point"])).leaf_order()
            )
            if len(replies):
                candidates = pa.concat_tables(
                    [candidates, parcels.unpack_messages(replies)]
                ).combine_chunks()
            neighbour_lists = _build_neighbour_lists(
                candidates, own["cell"][0], k, ["id"], mutual=True
            )
            return pa.Table.from_batches(neighbour_lists, _LISTS)

        points_by_cell = cells.group(cells.send_home(self._candidates()))
        query_messages = points_by_cell.applyInArrow(
            route_queries, parcels.MESSAGE_SCHEMA
        )
        replies = points_by_cell.cogroup(cells.group(query_messages)).applyInArrow(
            answer_queries, parcels.MESSAGE_SCHEMA
        )
        schema = _neighbour_list_schema(self.points.select("id"))
        return points_by_cell.cogroup(cells.group(replies)).applyInArrow(search, schema)

    def nearest_to(
        self, query_points: DataFrame, k: int, shown: Sequence[str] = ()
    ) -> DataFrame:
        """Like ``nearest``, but for materialized ``(id, point)`` rows that are not in the index.

        Each neighbour includes the indexed point's ``shown`` columns as additional struct fields.
        """
        cells = self.cells

        @releases_memory
        def route_queries(messages: pa.Table) -> pa.Table:
            is_indexed = messages["asker"].to_numpy() == parcels.NO_REQUESTER
            if is_indexed.all():
                return messages.drop_columns("turn")[:0]
            queries = parcels.unpack_messages(messages.filter(~is_indexed))
            points = as_matrix(queries["point"])
            radii = np.full(len(queries), math.inf)
            if is_indexed.any():
                tree = BoxTree(
                    as_matrix(
                        parcels.unpack_messages(messages.filter(is_indexed))["point"]
                    )
                )
                radii = tree.tightened(points, tree.radii_around(points, k), k)
            requester_id = (
                messages["cell"][0].as_py() + messages["turn"][0].as_py() * cells.count
            )
            queries_with_radii = queries.append_column("radius", [radii])
            return parcels.pack_messages(
                queries_with_radii, *cells.within(points, radii), requester_id
            )

        @releases_memory
        def answer_queries(messages: pa.Table) -> pa.Table:
            messages, requester_ids = (
                messages.drop_columns("turn"),
                messages["asker"].to_numpy(),
            )
            is_indexed = requester_ids == parcels.NO_REQUESTER
            local_queries = messages.filter(
                ~is_indexed
                & (requester_ids % cells.count == messages["cell"].to_numpy())
            )
            if not is_indexed.any():
                return local_queries
            local_points = parcels.unpack_messages(messages.filter(is_indexed))
            query_messages = messages.filter(~is_indexed)
            return pa.concat_tables(
                [
                    local_queries,
                    _build_reply_messages(local_points, query_messages, cells, k),
                ]
            )

        @releases_memory
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            messages = pa.Table.from_batches(batches)
            rows = parcels.unpack_messages(messages)
            cell = messages["cell"][0]
            yield from _build_neighbour_lists(
                rows, cell, k, ["id", *shown], mutual=False
            )

        index_messages = materialize(cells.send_home(self._candidates(*shown)))
        home_queries = materialize(
            cells.send_home(query_points.select("id", "point"), asker=0)
        )
        query_messages = _group_points_and_queries(
            index_messages, home_queries, cells
        ).applyInArrow(route_queries, parcels.MESSAGE_SCHEMA)
        replies = _group_points_and_queries(
            index_messages, materialize(query_messages), cells
        ).applyInArrow(answer_queries, parcels.MESSAGE_SCHEMA)
        schema = _neighbour_list_schema(self.points.select("id", *shown))
        neighbour_lists = _repartition_and_group(replies, cells, "asker").applyInArrow(
            search, schema
        )
        return neighbour_lists.filter("size(neighbours) > 0")

    def spread(
        self, results: DataFrame, claims: DataFrame, **scores: Column
    ) -> DataFrame:
        """Materialize ``results``, keyed by ``id``, for every ``claim_id``, including duplicates.

        ``scores`` are additional columns to compute from each ``point`` in the same pass.
        """
        columns = ["claim_id", *results.drop("id").columns, *scores]
        last_copy_point = F.expr("if(is_last_copy, point, NULL)")
        scored = self.points.withColumns({**scores, "point": last_copy_point})
        indexed_results = materialize(
            scored.join(results, "id", "left").select(*columns, "point")
        )
        representatives = indexed_results.dropna(subset="point").withColumnRenamed(
            "claim_id", "twin"
        )
        duplicate_candidates = BloomFilter(representatives.select("point")).possible(
            claims
        )
        duplicates = adaptive_lookup_join(
            duplicate_candidates, "point", representatives, spread_by="claim_id"
        )
        unindexed_results = duplicates.filter("claim_id > twin")
        return indexed_results.select(*columns).union(
            materialize(unindexed_results.select(*columns))
        )

    def _candidates(self, *shown: str) -> DataFrame:
        tie_breakers = (name for name in _TIE_BREAKERS if name in self.points.columns)
        return self.points.select(*dict.fromkeys([*tie_breakers, "point", *shown]))


def materialize_points(claims: DataFrame) -> DataFrame:
    """Materialize each claim's ``claim_id`` and ``point`` with a unique surrogate ``id``."""
    surrogate_id = F.monotonically_increasing_id().alias("id")
    return materialize(claims.select(surrogate_id, "claim_id", "point"))


def compute_search_radii(
    local_points: pa.Table, k: int, unless_within: float | None = None
) -> np.ndarray:
    """Return the radius that each point in a cell must search to find its ``k`` neighbours."""
    points = as_matrix(local_points["point"])
    tree = BoxTree(points)
    radii = tree.neighbour_radii(k)
    if unless_within is not None:
        return np.where(radii <= unless_within, _NOT_ASKING, unless_within)
    order = tree.leaf_order()
    radii[order] = tree.tightened(points[order], radii[order], k + 1)
    return radii


def build_query_messages(
    local_points: pa.Table, radii: np.ndarray, home: int, cells: Cells
) -> pa.Table:
    """Build messages that send each point and its ``radius`` to the other cells within that radius.

    The home cell already has the points, so it receives only the radii, in the same row order.
    """
    rows, target_cells = cells.within(as_matrix(local_points["point"]), radii)
    queries = local_points.append_column("radius", [radii])
    is_remote = target_cells != home
    remote_messages = parcels.pack_messages(
        queries, rows[is_remote], target_cells[is_remote], home
    )
    all_rows = np.arange(len(local_points))
    local_messages = parcels.pack_messages(
        queries.select(["radius"]), all_rows, np.full_like(all_rows, home)
    )
    return pa.concat_tables([local_messages, remote_messages])


def split_query_messages(messages: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Split a cell's messages into its own radii message and the messages from other cells."""
    is_local = messages["asker"].to_numpy() == parcels.NO_REQUESTER
    return messages.filter(is_local), messages.filter(~is_local)


def search_cell(
    tree: BoxTree, points: np.ndarray, ids: np.ndarray, radii: np.ndarray, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Find up to ``k`` nearest neighbours in ``tree`` for each point with a non-negative radius.

    Yields batches of query indices, ``(position in batch, neighbour)`` pairs and their distances.
    """
    query_indices = np.flatnonzero(radii >= 0)
    for start in range(0, len(query_indices), QUERIES_PER_PASS):
        queries = query_indices[start : start + QUERIES_PER_PASS]
        candidates = [np.empty((2, 0), np.intp)]
        buffered_count = 0
        for pairs in tree.candidates(points[queries], radii[queries]):
            candidates.append(np.array(pairs))
            buffered_count += len(pairs[0])
            if buffered_count > MAX_CANDIDATES:
                candidates = [
                    _select_k_nearest(np.hstack(candidates), queries, points, ids, k)[0]
                ]
                buffered_count = 0
        yield queries, *_select_k_nearest(
            np.hstack(candidates), queries, points, ids, k
        )


def _group_points_and_queries(
    index_messages: DataFrame, query_messages: DataFrame, cells: Cells
) -> GroupedData:
    """Group indexed-point and query messages by cell, salting cells that have too many queries."""
    salt_counts = query_messages.groupBy("cell").agg(
        F.ceil(F.sum("size") / MAX_CELL_POINTS).alias("turns")
    )
    points, queries = (
        df.join(F.broadcast(salt_counts), "cell")
        for df in (index_messages, query_messages)
    )
    points = points.withColumn("turn", F.expr("explode(sequence(1, turns))"))
    queries = queries.withColumn("turn", F.expr("pmod(xxhash64(rows), turns) + 1"))
    return _repartition_and_group(
        points.unionByName(queries).drop("turns"), cells, "cell", "turn"
    )


def _repartition_and_group(rows: DataFrame, cells: Cells, *key: str) -> GroupedData:
    num_partitions = max(
        shuffle_partitions(rows.sparkSession), cells.count // MAX_CELLS_PER_TASK
    )
    return rows.repartition(num_partitions, *key).groupBy(*key)


def _unpack_cell_points(own: pa.Table) -> pa.Table:
    """Unpack a cell's points, sorted by id so that the result is independent of message order."""
    return parcels.unpack_messages(own).sort_by("id")


def _tie_break_ranks(rows: pa.Table) -> np.ndarray:
    """Return each row's rank in the ordering used to break distance ties."""
    keys = [(name, "ascending") for name in _TIE_BREAKERS if name in rows.column_names]
    return np.argsort(pc.sort_indices(rows, keys, null_placement="at_start").to_numpy())


def _round_up_radii(radii: np.ndarray) -> np.ndarray:
    """Round positive radii up to float32 precision, which halves their compressed size."""
    return np.where(radii > 0, np.nextafter(radii.astype(np.float32), np.inf), radii)


def _reduce_precision(
    local_points: pa.Table, radii: np.ndarray
) -> tuple[pa.Table, np.ndarray]:
    """Truncate coordinates to their upper 32 bits and widen the radii by the rounding error.

    Points in clusters too dense to tolerate that error keep full precision.
    """
    points = as_matrix(local_points["point"])
    truncated = (points.view(np.int64) >> 32 << 32).view(np.float64)
    errors = euclidean_distances(points, truncated)
    can_truncate = errors <= _max_rounding_errors(truncated, radii)
    axes = np.where(can_truncate, truncated.T, points.T)
    reduced_points = pa.StructArray.from_arrays(
        list(axes), fields=list(local_points["point"].type)
    )
    return pa.table({"point": reduced_points}), _round_up_radii(
        np.where(can_truncate, radii + errors, radii)
    )


def _max_rounding_errors(points: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """Return an upper bound on the distance between each truncated query point and its original."""
    return np.minimum(np.linalg.norm(points, axis=1) / 2**20, radii / 2**10)


def _build_reply_messages(
    local_points: pa.Table, query_messages: pa.Table, cells: Cells, k: int
) -> pa.Table:
    """Build one reply per requester with the local candidate neighbours of its queries."""
    if not len(query_messages):
        return query_messages
    point_count = len(local_points)
    requester_ids = parcels.get_requester_ids(query_messages)
    queries = parcels.unpack_messages(query_messages)
    points = as_matrix(queries["point"])
    radii = queries["radius"].to_numpy()
    tree = BoxTree(as_matrix(local_points["point"]))
    max_errors = _max_rounding_errors(points, radii)
    pair_keys = [np.empty(0, np.int64)]
    buffered_count = 0
    for query_idx, point_idx in tree.contenders(points, radii, k, max_errors):
        pair_keys.append(requester_ids[query_idx] * point_count + point_idx)
        buffered_count += len(query_idx)
        if buffered_count > MAX_CANDIDATES:
            pair_keys = [np.unique(np.concatenate(pair_keys))]
            buffered_count = 0
    recipient_ids, rows = np.divmod(np.unique(np.concatenate(pair_keys)), point_count)
    local_points = local_points.append_column(
        "radius", [np.full(point_count, _NOT_ASKING)]
    )
    return parcels.pack_messages(
        local_points, rows, recipient_ids % cells.count, recipient_ids
    )


def _build_neighbour_lists(
    table: pa.Table, cell: pa.Scalar, k: int, shown: Sequence[str], mutual: bool
) -> Iterator[pa.RecordBatch]:
    """Yield neighbour lists with the ``shown`` columns from a table of queries and their replies.

    If ``mutual`` is true, query points can also be neighbours of each other.
    """
    points = as_matrix(table["point"])
    ids = table["id"].to_numpy()
    radii = table["radius"].to_numpy()
    eligible = np.flatnonzero(mutual | (radii == _NOT_ASKING))
    if not len(eligible):
        return
    tree = BoxTree(points[eligible], eligible)
    for queries, (query, neighbour), distance in search_cell(
        tree, points, _tie_break_ranks(table), radii, k
    ):
        fields = (table[name].chunk(0).take(neighbour) for name in shown)
        entries = pa.StructArray.from_arrays([distance, *fields], ["distance", *shown])
        offsets = np.searchsorted(query, np.arange(len(queries) + 1))
        neighbour_lists = pa.ListArray.from_arrays(offsets, entries)
        cell_ids = pa.repeat(cell, len(queries))
        yield pa.record_batch(
            {"id": ids[queries], "cell": cell_ids, "neighbours": neighbour_lists}
        )


def _neighbour_list_schema(shown: DataFrame) -> str:
    entry_schema = shown.selectExpr("0D AS distance", "*").schema.simpleString()
    return f"id long, cell int, neighbours array<{entry_schema}>"


def _select_k_nearest(
    pairs: np.ndarray, queries: np.ndarray, points: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's ``k`` nearest ``(query, neighbour)`` pairs, sorted, with distances."""
    query, neighbour = pairs = pairs[:, queries[pairs[0]] != pairs[1]]
    distance = euclidean_distances(
        points.take(queries[query], axis=0), points.take(neighbour, axis=0)
    )
    # Pack query, distance and id into one integer key, which sorts several times faster.
    distance_rank = np.unique(distance, return_inverse=True)[1]
    id_rank = np.argsort(np.argsort(ids))
    order = np.argsort(
        (query * len(distance) + distance_rank) * len(ids) + id_rank[neighbour]
    )
    sorted_queries = query[order]
    top_k = order[
        np.arange(len(order)) - np.searchsorted(sorted_queries, sorted_queries) < k
    ]
    return pairs[:, top_k], distance[top_k]
