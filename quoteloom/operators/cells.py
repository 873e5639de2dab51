"""A tree of cells over unit vectors (`id`, `vector`), and work on their members in tiles.

All vectors start in one cell. A cell with more of them than fit a tile is split by k-means over
all its members, and so on down, so the tree grows with the data. Centres are rows of a table like
the vectors themselves; nothing is sampled, collected or broadcast. A cell is named by its path.

A vector that has few tiles to search is copied to each. One that has many, as most do where the
data does not cluster, *roams*: all vectors are stored once in blocks, and tasks read the pairs of
blocks that must meet. So disk and shuffles grow with the vectors, however little is pruned.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from quoteloom.operators.vectors import to_list_array, to_matrix
from quoteloom.session import checkpointed, register_pickle_by_value

register_pickle_by_value(__name__)

TILE_SIZE = 2048
# Widens geometric bounds so that floating-point error cannot hide a partner.
EPSILON = 1e-6

_CHILDREN_PER_SPLIT = 256
_KMEANS_ITERATIONS = 2
# A child that keeps more of its parent's members than this is a mass of copies, and stays whole.
_INDIVISIBLE_SHARE = 0.75
# If vectors would be copied to more tiles than this on average, those above it roam instead.
_MAX_REPLICAS = 8
# Stands for all cells at once, and sorts after every path.
_ALL_CELLS = "~"
_BLOCKS_PER_FILE = 4
_ASSIGNMENT_SCHEMA = "id string, vector array<double>, cell string, to_centre double"

# Makes rows of some visitors and some residents.
TileFunction = Callable[[pa.Table, pa.Table], pa.Table]


@dataclass(frozen=True)
class CellTree:
    """The centres of each level, and the `residents` with their `cell` and similarity `to_centre`.

    A centre has the path of its cell as `id`, and that of the parent as `cell`.
    """

    levels: list[DataFrame]
    residents: DataFrame
    tile_size: int

    def visits(self, seekers: DataFrame, reach: Column) -> DataFrame:
        """One row per seeker and `cell` that may hold a vector within `reach` of it.

        `seekers` are residents, whose own cell becomes `home`. A child is passed over only if the
        plane between its centre and the seeker's nearest lies beyond reach. Where a seeker reaches
        too many children, one row that stands for all cells takes their place.
        """
        visitors = seekers.withColumns({"home": col("cell"), "cell": lit("")})
        for centres in self.levels:
            reaching = visitors.withColumn("reach", reach)
            moved = apply_in_tiles(
                reaching,
                centres,
                _route_to_candidate_cells,
                reaching.schema,
                self.tile_size,
            )
            arrived = visitors.join(centres, "cell", "left_anti")
            visitors = checkpointed(moved.drop("reach").unionByName(arrived))
        return visitors

    def compare(self, visits: DataFrame, work: TileFunction, schema: str) -> DataFrame:
        """`work` on tiles in which each visitor meets all residents of the cells that it visits.

        Both sides have the residents' columns. A visitor may stand on either, and may meet the
        residents of other cells too.
        """
        sizes = self.residents.groupBy("cell").count()
        tiles = coalesce(ceil(col("count") / self.tile_size), lit(_MAX_REPLICAS + 1))
        span = F.min("cell").alias("first"), F.max("cell").alias("last")
        costs = checkpointed(
            visits.join(sizes, "cell", "left")
            .groupBy("id")
            .agg(F.sum(tiles).alias("tiles"), *span)
        )
        costly = least("tiles", costs.select(avg("tiles")).scalar()) > _MAX_REPLICAS
        everywhere = col("last") == _ALL_CELLS
        first = when(everywhere, "").otherwise(col("first"))
        roamers = costs.where(everywhere | costly).withColumn("first", first)
        copied = visits.join(roamers, "id", "left_anti").select(*self.residents.columns)
        met = apply_in_tiles(copied, self.residents, work, schema, self.tile_size)
        if roamers.isEmpty():
            return met
        return met.union(_apply_to_block_pairs(self._blocks(roamers), work, schema))

    def _blocks(self, roamers: DataFrame) -> DataFrame:
        """The residents in numbered blocks of at most a tile, the `rows` of each as Arrow bytes.

        A block holds cells from `least` to `greatest`. Roamers have blocks of their own, which
        search cells from `first` to `last`.
        """
        size = self.tile_size
        columns = self.residents.columns
        bounds = ("least", "greatest", "first", "last")
        shape = pa.schema({**dict.fromkeys(bounds, pa.string()), "rows": pa.binary()})

        def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                roaming = len(batch) - batch["last"].null_count
                cuts = (
                    *range(0, roaming, size),
                    *range(roaming, len(batch), size),
                    len(batch),
                )
                for block in (batch[start:stop] for start, stop in pairwise(cuts)):
                    held = pc.min(block["cell"]), pc.max(block["cell"])
                    sought = pc.min(block["first"]), pc.max(block["last"])
                    values = *held, *sought, _to_bytes(block.select(columns))
                    yield pa.record_batch([[value] for value in values], shape)

        files = -(-self.residents.count() // (size * _BLOCKS_PER_FILE))
        order = col("last").isNull(), "cell", "id"
        return checkpointed(
            self.residents.join(roamers, "id", "left")
            .repartitionByRange(files, *order)
            .sortWithinPartitions(*order)
            .mapInArrow(packed, from_arrow_schema(shape))
            .withColumn("number", monotonically_increasing_id())
        )


def build_cell_tree(vectors: DataFrame, tile_size: int = TILE_SIZE) -> CellTree:
    """Split cells until each fits a tile or cannot be divided."""
    at_the_root = {"cell": lit(""), "to_centre": lit(-1.0)}
    settled = vectors.select("id", "vector").withColumns(at_the_root)
    full = settled.groupBy("cell").count().where(col("count") > tile_size)
    levels = []
    while not full.isEmpty():
        members = settled.join(full, "cell")
        levels.append(centres := _train_centres(members, tile_size))
        moved = apply_in_tiles(
            members, centres, _assign_to_nearest_cell, _ASSIGNMENT_SCHEMA, tile_size
        )
        settled = checkpointed(
            moved.unionByName(settled.join(full, "cell", "left_anti"))
        )
        limits = centres.join(full, "cell").select(
            "id", col("count") * _INDIVISIBLE_SHARE
        )
        children = (
            settled.groupBy("cell").count().join(limits.toDF("cell", "limit"), "cell")
        )
        divisible = col("count").between(tile_size + 1, col("limit"))
        full = checkpointed(children.where(divisible).drop("limit"))
    return CellTree(levels, settled, tile_size)


def apply_in_tiles(
    visitors: DataFrame,
    residents: DataFrame,
    work: TileFunction,
    schema: StructType | str,
    tile_size: int,
) -> DataFrame:
    """Cut both sides of each `cell` into parts of about `tile_size`, and `work` on every two."""
    sides = {"visitor": visitors, "resident": residents}
    rows = visitors.withColumn("side", lit("visitor")).unionByName(
        residents.withColumn("side", lit("resident")), allowMissingColumns=True
    )
    counts = (
        ceil(count_if(col("side") == side) / tile_size).alias(side) for side in sides
    )
    # Joined with a stored table, the rows of one large cell can be split over many tasks.
    parts = checkpointed(rows.groupBy("cell").agg(*counts).where(least(*sides) > 0))
    rows = rows.join(parts, "cell")
    for side in sides:
        own, every = array(pmod(xxhash64("id"), side)), sequence(lit(0), col(side) - 1)
        rows = rows.withColumn(
            side, explode(when(col("side") == side, own).otherwise(every))
        )
    columns = {side: table.columns for side, table in sides.items()}

    def on_tile(tile: pa.Table) -> pa.Table:
        own = {side: tile["side"].to_numpy() == side for side in columns}
        if not all(mask.any() for mask in own.values()):
            return pa.table({})
        return work(
            *(tile.select(names).filter(own[side]) for side, names in columns.items())
        )

    return rows.groupBy("cell", *sides).applyInArrow(on_tile, schema)


def _apply_to_block_pairs(
    blocks: DataFrame, work: TileFunction, schema: str
) -> DataFrame:
    """`work` once on every two blocks of which one searches a cell that the other holds."""

    def on_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in zip(*batch.columns):
                sides = (
                    pa.ipc.open_stream(rows.as_buffer()).read_all() for rows in pair
                )
                yield from work(*sides).to_batches()

    def searches(one: str, other: str) -> Column:
        return expr(f"{one}.first <= {other}.greatest AND {one}.last >= {other}.least")

    meet = expr("a.number <= b.number") & (searches("a", "b") | searches("b", "a"))
    # This join reads the files of both sides in its tasks, without a shuffle or a broadcast.
    pairs = blocks.alias("a").join(blocks.hint("shuffle_replicate_nl").alias("b"), meet)
    both = col("a.rows").alias("visitors"), col("b.rows").alias("residents")
    return pairs.select(*both).mapInArrow(on_pairs, schema)


def _to_bytes(rows: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema) as stream:
        stream.write_batch(rows)
    return sink.getvalue().to_pybytes()


def _train_centres(members: DataFrame, tile_size: int) -> DataFrame:
    """Spherical k-means within each cell, with two centres for each tile's worth of members."""
    turn = row_number().over(
        Window.partitionBy("cell").orderBy(xxhash64("id", "cell"), "id")
    )
    centres = (
        members.withColumn("turn", turn)
        .where(col("turn") <= min(_CHILDREN_PER_SPLIT, tile_size))
        .where(col("turn") <= 2 * ceil(col("count") / tile_size))
        .select("cell", concat("cell", "turn", lit("/")).alias("id"), "vector")
    )
    partial_sum = "cell string, id string, vector array<double>"
    in_order = sort_array(collect_list(struct("pos", "sum")))["sum"]
    for _ in range(_KMEANS_ITERATIONS):
        centres = checkpointed(
            apply_in_tiles(
                members, centres, _sum_vectors_by_centre, partial_sum, tile_size
            )
            .select("cell", "id", posexplode("vector"))
            .groupBy("cell", "id", "pos")
            .agg(F.sum("col").alias("sum"))
            .groupBy("cell", "id")
            .agg(in_order.alias("sums"), sqrt(F.sum(col("sum") ** 2)).alias("norm"))
            .select(
                "cell",
                "id",
                transform("sums", lambda x: x / col("norm")).alias("vector"),
            )
        )
    return centres


def _score_centres(
    members: pa.Table, centres: pa.Table
) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """The centres in a fixed order, their matrix, and each member's similarity to each.

    A mass of copies attracts many centres; one is kept, so that they stay together.
    """
    centres = centres.sort_by("id")
    matrix = to_matrix(centres["vector"])
    kept = ~np.triu(matrix @ matrix.T > 0.98, k=1).any(axis=0)
    return (
        centres.filter(kept),
        matrix[kept],
        to_matrix(members["vector"]) @ matrix[kept].T,
    )


def _sum_vectors_by_centre(members: pa.Table, centres: pa.Table) -> pa.Table:
    centres, matrix, similarity = _score_centres(members, centres)
    sums = EPSILON * matrix
    np.add.at(sums, similarity.argmax(axis=1), to_matrix(members["vector"]))
    return centres.drop_columns("vector").append_column("vector", to_list_array(sums))


def _assign_to_nearest_cell(members: pa.Table, centres: pa.Table) -> pa.Table:
    centres, _, similarity = _score_centres(members, centres)
    return (
        members.select(["id", "vector"])
        .append_column("cell", centres["id"].take(similarity.argmax(axis=1)))
        .append_column("to_centre", pa.array(similarity.max(axis=1)))
    )


def _route_to_candidate_cells(visitors: pa.Table, centres: pa.Table) -> pa.Table:
    centres, matrix, similarity = _score_centres(visitors, centres)
    apart = np.sqrt(np.maximum(2 - 2 * matrix @ matrix.T, 0))[similarity.argmax(axis=1)]
    behind = similarity.max(axis=1, keepdims=True) - similarity
    reached = behind <= visitors["reach"].to_numpy()[:, None] * apart + EPSILON
    copies = reached.sum(axis=1, keepdims=True)
    roams = np.minimum(copies, copies.mean()) > _MAX_REPLICAS
    visitor, child = np.nonzero(np.hstack([reached & ~roams, roams]))
    cells = pa.array([*centres["id"].to_pylist(), _ALL_CELLS]).take(child)
    moved = visitors.take(visitor)
    return moved.set_column(moved.column_names.index("cell"), "cell", cells)
