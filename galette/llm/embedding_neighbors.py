"""Near-duplicate embeddings through an inverted multi-index.

Each half of the vectors has a codebook of its own; the pairs of codewords form
a grid with many cells for little training.  A vector lies in one cell and
looks for neighbours in every cell that may hold them, nearest cells first,
until the wanted recall is reached.  Cosines of whole vectors decide.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galette.llm.components import connected_components

# Codewords of each half, at least; there are more when cells would outgrow a block.
CODEWORDS = 16
# Vectors that the codebooks are fitted on, at least, and for each codeword; all vectors are indexed.
SAMPLE = 10_000
SAMPLE_PER_CODEWORD = 50
# Most vectors on either side of one comparison of blocks.
BLOCK = 1500


def stack(column: pa.Array, width: int) -> np.ndarray:
    """List rows of equal length as a matrix of unit vectors in double precision."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = flat.reshape(-1, width)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # squares of extreme values would overflow
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def fit_codebook(points: np.ndarray, size: int, rounds: int = 12) -> np.ndarray:
    """Lloyd's k-means from evenly spaced sample points."""
    centres = points[np.linspace(0, len(points) - 1, min(size, len(points))).astype(int)]
    for _ in range(rounds):
        nearest = squared_distances(points, centres).argmin(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        counts = np.bincount(nearest, minlength=len(centres))[:, None]
        centres = np.where(counts > 0, sums / np.maximum(counts, 1), centres)
    return centres


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.maximum((points**2).sum(1)[:, None] - 2 * points @ centres.T + (centres**2).sum(1)[None, :], 0)


def border_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distance from each point to each cell, at least: that to the farthest border on the way."""
    to = squared_distances(points, centres)
    gaps = np.sqrt(squared_distances(centres, centres))
    out = np.zeros_like(to)
    for other in range(len(centres)):
        gap = np.where(gaps[other] > 0, 2 * gaps[other], np.inf)
        out = np.maximum(out, (to - to[:, other : other + 1]) / gap)
    return out**2


def visited_cells(vectors: np.ndarray, codebooks: list[np.ndarray], reach: float) -> tuple[np.ndarray, np.ndarray]:
    """(vector, cell) of all grid cells whose summed border distances are within ``reach``.

    Both halves are walked from their nearest codeword outwards; a row of the
    grid ends with the first cell out of reach.
    """
    half = vectors.shape[1] // 2
    first = border_distances(vectors[:, :half], codebooks[0])
    second = border_distances(vectors[:, half:], codebooks[1])
    by = np.argsort(second, axis=1, kind="stable")
    second = np.take_along_axis(second, by, axis=1)
    rows, cells = [], []
    for code in range(first.shape[1]):
        within = (first[:, code : code + 1] + second <= reach).sum(axis=1)
        row = np.repeat(np.arange(len(vectors)), within)
        step = np.arange(within.sum()) - np.repeat(np.cumsum(within) - within, within)
        rows.append(row)
        cells.append(code * second.shape[1] + by[row, step])
    return np.concatenate(rows), np.concatenate(cells)


def star_labels(linked: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id in the component of every row and column of a matrix of links."""
    rows, columns = rows.copy(), columns.copy()
    top = np.iinfo(np.int64).max
    while True:
        new_rows = np.minimum(rows, np.where(linked, columns[None, :], top).min(axis=1, initial=top))
        new_columns = np.minimum(columns, np.where(linked, new_rows[:, None], top).min(axis=0, initial=top))
        if (new_rows == rows).all() and (new_columns == columns).all():
            return rows, columns
        rows, columns = new_rows, new_columns


def _compare(members: pa.Table, seekers: pa.Table, cosine: float, width: int) -> pa.Table:
    """Weighted link counts of the seekers, and links that join components (with count 0)."""
    if not members.num_rows or not seekers.num_rows:
        return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64()), "n": pa.array([], pa.int64())})
    left, right = seekers.combine_chunks(), members.combine_chunks()
    a, b = left["id"].to_numpy(), right["id"].to_numpy()
    linked = stack(left["vector"].combine_chunks(), width) @ stack(right["vector"].combine_chunks(), width).T >= cosine
    linked &= a[:, None] != b[None, :]
    counts = linked @ right["copies"].to_numpy()
    rows, columns = star_labels(linked, a, b)
    source, target = np.concatenate([a, b]), np.concatenate([rows, columns])
    moved, found = source != target, counts > 0
    return pa.table({
        "a": np.concatenate([a[found], source[moved]]), "b": np.concatenate([a[found], target[moved]]),
        "n": np.concatenate([counts[found], np.zeros(moved.sum(), np.int64)]),
    })


def _linked_vectors(vectors: DataFrame, width: int, cosine: float, recall: float) -> DataFrame:
    """(vec_id, n_links, component_id) of usable vectors (vec_id, label, vector) of one length."""
    # Equal vectors are one class; the smallest id stands for it.
    digest = F.sha2(F.to_json(F.struct("vector")).cast("binary"), 256)
    keyed = vectors.select("vec_id", "label", digest.alias("content"), "vector")
    classes = keyed.groupBy("label", "content").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")).checkpoint()
    members = keyed.select("vec_id", "label", "content").join(classes, ["label", "content"]).select("vec_id", "id", "copies").checkpoint()
    points = keyed.dropDuplicates(["vec_id"]).join(classes.select("id", "copies"), F.col("vec_id") == F.col("id")).select("id", "label", "vector", "copies")

    codewords = max(CODEWORDS, math.ceil((classes.count() / BLOCK) ** 0.5))
    sample = points.select("vector").orderBy(F.xxhash64("id")).limit(max(SAMPLE, SAMPLE_PER_CODEWORD * codewords)).toArrow()["vector"].combine_chunks()
    unit = stack(sample, width)
    half = width // 2
    books = vectors.sparkSession.sparkContext.broadcast([fit_codebook(unit[:, :half], codewords), fit_codebook(unit[:, half:], codewords)])
    # A near-duplicate moves by this squared distance at most, spread over all dimensions; the part across
    # the borders of two cells then follows a chi-square distribution of two degrees.
    reach = (2 - 2 * cosine) / width * -2 * math.log(1 - recall)

    def cells(batches, visit: float):
        for batch in batches:
            row, cell = visited_cells(stack(batch["vector"], width), books.value, visit)
            if visit == 0:  # a vector on a border belongs to the first of its cells
                row, first = np.unique(row, return_index=True)
                cell = cell[first]
            out = batch.take(pa.array(row))
            yield pa.RecordBatch.from_arrays([*out.columns, pa.array(cell.astype(np.int32))], names=[*batch.schema.names, "cell"])

    schema = f"id bigint, label {dict(points.dtypes)['label']}, vector array<double>, copies bigint, cell int"
    homes = points.mapInArrow(lambda batches: cells(batches, 0.0), schema)
    seekers = points.mapInArrow(lambda batches: cells(batches, reach), schema)
    place = ["label", "cell"]
    crowd = homes.groupBy(*place).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("home_blocks"))
    visits = seekers.groupBy(*place).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("seeker_blocks"))
    blocks = crowd.join(visits, place).checkpoint()
    own = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    homes = homes.join(blocks, place).withColumns({"home": own("home_blocks"), "seeker": every("seeker_blocks")})
    seekers = seekers.join(blocks, place).withColumns({"seeker": own("seeker_blocks"), "home": every("home_blocks")})
    meeting = [*place, "home", "seeker"]
    found = (
        homes.select(*meeting, "id", "vector", "copies").groupBy(*meeting)
        .cogroup(seekers.select(*meeting, "id", "vector").groupBy(*meeting))
        .applyInArrow(lambda left, right: _compare(left, right, cosine, width), "a bigint, b bigint, n bigint")
        .checkpoint()
    )
    counts = found.filter("n > 0").groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("others"))
    component = connected_components(found.filter("n = 0").select("a", "b")).toDF("id", "component_id")
    return members.join(counts, "id", "left").join(component, "id", "left").select(
        "vec_id", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "id").alias("component_id")
    )


def near_duplicate_vectors(embeddings: DataFrame, cosine: float = 0.98, recall: float = 0.999) -> DataFrame:
    """Link vectors (vec_id, embedding, label) of equal label and length whose cosine is at least ``cosine``.

    Returns vec_id, n_links (other vectors linked directly), component_id
    (smallest vec_id reachable) and kept (vec_id = component_id).  ``recall``
    is the expected share of links found if near-duplicates differ in random
    directions.  Vectors that are null, zero or hold null or non-finite
    components, and rows without label, link with nothing.  Rows without vec_id
    stay apart, with a null component_id and kept true.  Every length has an
    index of its own.
    """
    rows = embeddings.select(
        F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"), "label"
    )
    fine = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.filter(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & fine & F.exists("vector", lambda x: x != 0))
    size = F.size("vector")
    widths = [r.width for r in usable.select(size.alias("width")).distinct().collect()]
    ids = rows.select("vec_id")
    none = embeddings.sparkSession.createDataFrame([], "vec_id bigint, n_links bigint, component_id bigint")
    linked = reduce(DataFrame.union, [_linked_vectors(usable.filter(size == width), width, cosine, recall) for width in widths] or [none])
    root = F.coalesce("component_id", "vec_id")
    return ids.join(linked.dropDuplicates(["vec_id"]), "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0).cast("bigint")).alias("n_links"), root.alias("component_id"),
        F.coalesce(root == F.col("vec_id"), F.lit(True)).alias("kept"),
    )
