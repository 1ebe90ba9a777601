"""An exact Jaccard self-join on word shingles, computed as a blocked sparse matrix product.

If ``A`` is the document-shingle incidence matrix, ``A @ A.T`` holds all pairwise overlaps. Almost
all entries are zero or too small to match, so only a few blocks are computed:

1. Rows and columns that cannot contribute to a link are pruned (``jaccard_rows``).
2. The remaining rows are grouped into tiles of bounded size, and candidate tile pairs are
   co-located (``jaccard_tiles``).
3. Their overlaps are summed over column blocks (``sparse_product``), and pairs below the minimum
   overlap for their set sizes are discarded.

Duplicates are multiplied only once. Shingles are compared by 64-bit hashes.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossrun.llm.jaccard_rows import SimilarityConfig, build_pruned_rows
from lossrun.llm.jaccard_tiles import TILE_ROWS, TiledProduct
from lossrun.llm.links import assign_components
from lossrun.scale.bloom import BloomFilter
from lossrun.scale.joins import salted_lookup_join, bloom_semi_join
from lossrun.scale.ordering import first_per_key
from lossrun.sources.scratch import materialize


def cluster_near_duplicates(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, n_links)`` for every row of ``documents``.

    Each document is the set of its distinct ``width``-word shingles, with ASCII letters lowercased;
    a shorter text is a single shingle. Documents are linked when their Jaccard similarity is at
    least ``threshold``, compared using integer arithmetic so that ties are included.
    ``component_id`` is the smallest id in the connected component.

    Null or blank text has no shingles and no links. Repeated rows are treated as duplicates. A row
    with a null id is linked as usual, but ``component_id`` is null only if the component has no
    other id. Texts are never truncated. Other columns are ignored, and empty input returns no rows.
    """
    clusters = _cluster_documents(
        documents, SimilarityConfig(width, threshold), tile_rows, TiledProduct.all_links
    )
    return clusters.select(
        "doc_id", F.col("size").alias("n_shingles"), "component_id", "n_links"
    )


def drop_near_duplicates(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate cluster, preserving all columns.

    Clusters are defined as in ``cluster_near_duplicates``. Rows without words are always kept. Link
    counts are not needed here, so pairs already known to be in the same cluster are skipped.
    """
    config = SimilarityConfig(width, threshold)
    clusters = _cluster_documents(
        documents, config, tile_rows, TiledProduct.connecting_links
    )
    row_key = F.struct("doc_id", "text_hash").alias("identity")
    members = materialize(
        clusters.filter("n_links > 0").groupBy("component", row_key).count()
    )
    sort_key = F.struct(F.isnull("identity.doc_id"), "identity", "count")
    canonical = (
        members.groupBy("component")
        .agg(F.min(sort_key).alias("first"))
        .select("first.*")
    )
    duplicates = members.join(
        canonical.filter("count = 1"), "identity", "left_anti"
    ).select("identity")
    drop_keys = materialize(duplicates)
    repeated_keys = canonical.filter("count > 1").select("identity")

    hashed_df = documents.select(_doc_id(), _text_hash(), F.struct("*").alias("row"))
    keyed_df = hashed_df.select(row_key, "row")
    drop_filter = BloomFilter(drop_keys)
    # Only Bloom filter matches are shuffled. A repeated canonical row is dropped, then added back
    # once.
    false_positives = drop_filter.possible(keyed_df).join(
        drop_keys, "identity", "left_anti"
    )
    deduped_df = first_per_key(
        bloom_semi_join(keyed_df, repeated_keys), ["identity"], [F.to_json("row")]
    )
    return (
        drop_filter.impossible(keyed_df)
        .union(false_positives)
        .union(deduped_df)
        .select("row.*")
    )


def _cluster_documents(
    documents: DataFrame,
    config: SimilarityConfig,
    tile_rows: int,
    find_links: Callable[[TiledProduct, DataFrame], DataFrame],
) -> DataFrame:
    texts = documents.select(_doc_id(), _text_hash(), F.col("text").cast("string"))
    pruned_df = materialize(build_pruned_rows(texts, config))
    candidates = pruned_df.filter("fingerprint IS NOT NULL")
    nodes = materialize(
        candidates.groupBy("fingerprint", "size", F.col("prefix")[0].alias("home")).agg(
            F.min("node").alias("node"),
            F.min("doc_id").alias("first_id"),
            F.count("*").alias("copies"),
        )
    )
    product = TiledProduct(candidates, config, tile_rows)
    summaries = find_links(product, nodes.select("node", "home", "size", "copies"))

    columns = ["doc_id", "text_hash", "size"]
    lookups = {"fingerprint": assign_components(nodes, summaries)}
    clustered_df = salted_lookup_join(
        candidates.select(*columns, "node", "fingerprint"), lookups, spread_by="node"
    )
    singletons_df = pruned_df.filter("fingerprint IS NULL").selectExpr(
        *columns, "0L AS n_links", "node AS component", "doc_id AS component_id"
    )
    return singletons_df.unionByName(clustered_df.drop("node", "fingerprint"))


def _doc_id() -> Column:
    return F.col("doc_id").cast("long")


def _text_hash() -> Column:
    return F.xxhash64(F.col("text").cast("string")).alias("text_hash")
