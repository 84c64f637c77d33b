"""Near duplicates among embeddings, found with one small-world graph per shard.

1. Every vector belongs to the cell of its nearest centre. A cell is a shard, or several
   of bounded size. In a shard, a vector close to
   an earlier one joins it as a member; only the others, the leaders, enter the
   shard's graph. All members of a leader are links of each other by the triangle
   inequality on angles, so a large group of copies is counted and never paired.
2. Each graph is audited: its beam widens until sampled searches find nearly all
   that brute force finds. A search whose whole beam is near widens its own.
3. A leader is searched in every cell whose centre is about as near to one of its members
   as the member's own. How near is measured on a sample, so that nearly all pairs at the limit
   share a cell. The number of these cells grows much more slowly than that of all cells.
4. For two leaders near each other, angles decide most members at once. The rest are
   compared by their cosine in double precision. Linked leaders form components.
"""

from __future__ import annotations

import math
import pickle

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import components
from .graph_index import Graph
from .stages import stage

_ROWS = "cell long, part long, vec_id long, leader long, angle double, unit array<double>, around array<long>, graph binary"
_SAMPLE = 16384  # vectors that centres are fitted on; every vector is indexed
_SLACK = 1e-4  # radians; covers the graph's single precision


def unit_vector(v: Column) -> Column:
    """``v`` with length 1 in double precision; null if it is null, empty, zero or not all finite."""
    wide = F.transform(v, lambda x: x.cast("double"))
    length = F.sqrt(F.aggregate(wide, F.lit(0.0), lambda total, x: total + x * x))
    scaled = F.transform(F.array(length), lambda n: F.when((n > 0) & (n < float("inf")), F.transform(wide, lambda x: x / n)))
    return F.get(scaled, F.lit(0))


def _angle(cosine: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosine, -1, 1))


def _fit(sample: np.ndarray, count: int, limit: float, share: float) -> tuple[np.ndarray, float]:
    """Centres of up to ``count`` cells, and the margin within which another centre counts as near.

    When sampled vectors turn by the angle ``limit``, the share ``share`` of them stays within
    reach: the old or the new vector has the other's cell among its near ones.
    """
    rng = np.random.default_rng(0)
    sample = np.unique(sample, axis=0)
    centres = sample[rng.choice(len(sample), max(1, min(count, len(sample) // 16)), replace=False)]
    for _ in range(8):
        own, total = (sample @ centres.T).argmax(1), np.zeros_like(centres)
        np.add.at(total, own, sample)
        length = np.linalg.norm(total, axis=1, keepdims=True)
        centres = np.where(length > 1e-9, total / np.maximum(length, 1e-9), centres)
    turn = rng.permutation(sample) - rng.permutation(sample)  # spread like the vectors themselves
    turn -= np.einsum("nd,nd->n", turn, sample)[:, None] * sample
    turn /= np.maximum(np.linalg.norm(turn, axis=1, keepdims=True), 1e-9)
    old, new = sample @ centres.T, (math.cos(limit) * sample + math.sin(limit) * turn) @ centres.T
    rows = np.arange(len(sample))
    gaps = np.minimum(old.max(1) - old[rows, new.argmax(1)], new.max(1) - new[rows, old.argmax(1)])
    return centres, float(np.quantile(gaps, share))


def _in_cells(usable: DataFrame, shards: int, limit: float, share: float) -> DataFrame:
    """Add each vector's cell, and around: its near cells, its own included."""
    sample = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(_SAMPLE).select("unit").toArrow().to_pandas()["unit"]
    fitted, first = {}, 0
    for dims, units in sample.groupby(sample.map(len)):
        centres, margin = _fit(np.stack(units), math.ceil(shards * len(units) / len(sample)), limit, share)
        fitted[dims] = first, centres, margin
        first += len(centres)

    def place(batches):
        for batch in batches:
            for dims, rows in batch.groupby(batch["unit"].map(len)):
                # a length too rare for the sample has one cell
                start, centres, margin = fitted.get(dims, (-dims, np.zeros((1, dims)), 0.0))
                likeness = np.stack(rows["unit"]) @ centres.T
                near = likeness >= likeness.max(1, keepdims=True) - margin
                yield rows.assign(cell=start + likeness.argmax(1), around=[start + np.flatnonzero(n) for n in near])

    return usable.mapInPandas(place, "vec_id long, unit array<double>, cell long, around array<long>")


def _wide_search(graph: Graph, queries: np.ndarray, beam: int, least: float) -> list[tuple[np.ndarray, np.ndarray]]:
    """All found vectors with a cosine of ``least`` or more; full beams are widened."""
    out: list = [None] * len(queries)
    waiting, beam = np.arange(len(queries)), min(beam, len(graph.vectors))
    while len(waiting):
        ids, scores = graph.search(queries[waiting], beam)
        near = (scores >= least) & (ids >= 0)
        full = near.all(1) & (beam < len(graph.vectors))
        for i in np.flatnonzero(~full):
            out[waiting[i]] = ids[i, near[i]], scores[i, near[i]]
        waiting, beam = waiting[full], min(2 * beam, len(graph.vectors))
    return out


def _audited(graph: Graph, least: float, recall: float, sample: int = 128) -> int:
    """The smallest beam whose searches find the share ``recall`` of what brute force finds."""
    queries = graph.vectors[:: max(1, len(graph.vectors) // sample)]
    queries = queries + np.roll(queries, 1, axis=0) * 0.3
    queries /= np.maximum(np.linalg.norm(queries, axis=1), 1e-9)[:, None]
    want = queries @ graph.vectors.T >= least
    beam = 16
    while beam < len(graph.vectors):
        found = sum(len(ids) for ids, _ in _wide_search(graph, queries, beam, least))
        if found >= recall * want.sum():
            break
        beam *= 2
    return beam


def _index(ball: float, reach: float, recall: float):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("vec_id", kind="stable")
        ids, units = rows["vec_id"].to_numpy(), np.array(rows["unit"].tolist())
        graph, leaders = Graph(units.shape[1]), np.zeros(0, np.int64)
        leader, angle = np.full(len(ids), -1), np.zeros(len(ids))
        for start in range(0, len(ids), 1024):
            wave = np.arange(start, min(start + 1024, len(ids)))
            if len(leaders):
                found = leaders[graph.search(units[wave], 16)[0][:, 0]]
                apart = _angle(np.einsum("nd,nd->n", units[wave], units[found]))
                joins = apart <= ball
                leader[wave[joins]], angle[wave[joins]] = found[joins], apart[joins]
            rest = wave[leader[wave] < 0]
            apart = _angle(units[rest] @ units[rest].T)
            for i, own in enumerate(rest):
                if leader[own] < 0:
                    joins = (apart[i] <= ball) & (leader[rest] < 0)
                    joins[i] = True
                    leader[rest[joins]], angle[rest[joins]] = own, np.where(rest[joins] == own, 0, apart[i, joins])
            new = rest[leader[rest] == rest]
            if len(new):
                graph.add(units[new])
                leaders = np.concatenate([leaders, new])
        beam = _audited(graph, math.cos(reach), recall)
        blob = pickle.dumps((ids[leaders], beam, graph))
        graphs = [blob] + [None] * (len(ids) - 1)  # one row of the shard carries its graph
        return rows.assign(leader=ids[leader], angle=angle, graph=graphs)[["cell", "part", "vec_id", "leader", "angle", "unit", "around", "graph"]]

    return run


def _search(reach: float):
    def run(queries: pd.DataFrame, graphs: pd.DataFrame) -> pd.DataFrame:
        pairs = []
        if len(queries) and len(graphs):
            ids, beam, graph = pickle.loads(graphs["graph"].iloc[0])
            found = _wide_search(graph, np.array(queries["unit"].tolist()), beam, math.cos(reach))
            for own, (near, cosine) in zip(queries["vec_id"], found, strict=True):
                pairs += [(own, b, c) for b, c in zip(ids[near], _angle(cosine), strict=True) if b != own]
        return pd.DataFrame(pairs, columns=["a", "b", "apart"]).astype({"a": "int64", "b": "int64", "apart": "float64"})

    return run


def near_vectors(vectors: DataFrame, cosine: float = 0.9, shard_size: int = 8192, recall: float = 0.98) -> DataFrame:
    """Link vectors whose cosine is ``cosine`` or more.

    ``vectors`` has vec_id (long, unique) and embedding (array of numbers). Returns
    for every row vec_id, n_links (other vectors linked directly), component_id (smallest
    vec_id reachable over links, itself included) and kept (vec_id = component_id).
    Vectors that are null, empty, zero or hold null or non-finite numbers, and
    vectors of different lengths, link with nothing. Other columns are ignored.
    """
    limit = math.acos(cosine)
    ball = limit / 2 - _SLACK
    reach = min(math.pi, limit + 2 * ball + _SLACK)
    usable = vectors.select("vec_id", unit_vector(F.col("embedding")).alias("unit")).where("unit is not null")
    shards = max(1, math.ceil(vectors.count() / shard_size))
    placed = _in_cells(usable, shards, limit, 1 - (1 - recall) / 10)
    parts = placed.groupBy("cell").agg(F.ceil(F.count("*") / (2 * shard_size)).alias("parts"))
    placed = placed.join(parts, "cell").withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts")).drop("parts")
    rows = stage(placed.groupBy("cell", "part").applyInPandas(_index(ball, reach, recall), _ROWS), "shards")

    members = rows.select("vec_id", "leader", "angle", "unit")
    wanted = stage(rows.select("leader", F.explode("around").alias("cell")).distinct(), "searches")
    blocks = wanted.groupBy("cell").agg(F.ceil(F.count("*") / shard_size).alias("blocks"))
    targets = rows.select("cell", "part").distinct().join(blocks, "cell")
    leaders = members.where("vec_id = leader").select("vec_id", "leader", F.col("unit").cast("array<float>"))  # as in the graphs
    queries = wanted.join(leaders, "leader").join(targets, "cell").withColumn("block", F.pmod(F.xxhash64("vec_id", F.lit(1)), "blocks"))
    queries = queries.select("cell", "part", "block", "vec_id", "unit")
    graphs = rows.where("graph is not null").join(blocks, "cell")
    graphs = graphs.select("cell", "part", "graph", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
    key = ["cell", "part", "block"]
    found = queries.groupBy(*key).cogroup(graphs.groupBy(*key)).applyInPandas(_search(reach), "a long, b long, apart double")
    pairs = stage(found.union(found.select("b", "a", "apart")).groupBy("a", "b").agg(F.min("apart").alias("apart")), "pairs")

    balls = members.groupBy("leader").agg(F.count("*").alias("n"), F.max("angle").alias("radius"))
    near = members.join(pairs, F.col("leader") == F.col("a")).join(balls.withColumnRenamed("leader", "b"), "b")
    slack = F.col("angle") + F.col("radius")
    sure = near.where(F.col("apart") + slack <= limit - _SLACK).select("vec_id", "a", "b", "n")
    open_ = near.where((F.col("apart") + slack > limit - _SLACK) & (F.col("apart") - slack <= limit + _SLACK)).select("vec_id", "unit", "a", "b")
    others = members.select(F.col("leader").alias("b"), F.col("unit").alias("other"))
    product = F.aggregate(F.zip_with("unit", "other", lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)
    checked = open_.join(others, "b").where(product >= cosine).groupBy("vec_id", "a", "b").agg(F.count("*").alias("n"))
    links = stage(sure.union(checked), "links")

    own = members.join(balls, "leader").select("vec_id", "leader", (F.col("n") - 1).alias("n"))
    counts = own.select("vec_id", "n").union(links.select("vec_id", "n")).groupBy("vec_id").agg(F.sum("n").alias("n_links"))
    merged = components(links.select(F.col("a").alias("u"), F.col("b").alias("v")).distinct()).withColumnRenamed("vertex", "leader")
    classes = own.select("vec_id", "leader").join(merged, "leader", "left").withColumn("component", F.coalesce("component", "leader"))
    smallest = classes.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    classes = classes.join(smallest, "component").select("vec_id", "component_id")
    out = vectors.select("vec_id").join(counts, "vec_id", "left").join(classes, "vec_id", "left")
    component = F.coalesce("component_id", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))
