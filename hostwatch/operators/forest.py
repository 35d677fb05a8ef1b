"""Isolation forest fitted and applied on Spark.

Fitting (Liu, Ting and Zhou, ICDM 2008, with the common library defaults):

1. *Sample.* Each row gets a hash of (seed, id); the P = min(n, trees * psi) rows with the smallest
   hashes form the sample (a bounded top-k, never a full sort), ranked by hash. Tree t takes ranks
   (t * psi + j) mod P for j < psi, so every tree sees psi distinct rows whatever the partitioning.
2. *Grow.* ``groupBy("tree").applyInPandas`` grows one tree per group of psi <= 256 rows. Each
   split picks a random feature that is not constant in the node and a uniform threshold between
   its minimum and maximum there; values <= threshold go left. Depth stops at ceil(log2 psi).
   Random draws are seeded by (seed, tree), so a refit gives the same forest.
3. *Score.* The node table (at most trees * 511 rows) is broadcast and every Arrow batch walks all
   trees level by level in NumPy. Path length is leaf depth + c(leaf size); the raw score is
   2 ** (-mean path / c(psi)).
4. *Calibrate.* The offset is the exact interpolated (1 - contamination) quantile of the raw scores
   of the training rows; anomaly_score = raw - offset and a row is flagged when it is above 0.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from hostwatch import schema as S
from hostwatch.functions.quantiles import exact_quantile

EULER_GAMMA = 0.5772156649


def average_path_length(m) -> np.ndarray:
    """c(m): expected path length of an unsuccessful search in a tree of m rows."""
    m = np.asarray(m, dtype=float)
    out = np.zeros_like(m)
    two = m == 2
    big = m > 2
    out[two] = 1.0
    mb = m[big]
    out[big] = 2.0 * (np.log(mb - 1.0) + EULER_GAMMA) - 2.0 * (mb - 1.0) / mb
    return out


@dataclass
class ForestModel:
    """A fitted forest: its node table and parameters."""

    nodes: DataFrame
    n_estimators: int
    sample_size: int
    contamination: float
    seed: int
    offset: float | None = None
    arrays: tuple | None = None

    def params_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [(self.n_estimators, self.sample_size, float(self.contamination), int(self.seed),
              None if self.offset is None else float(self.offset))], S.MODEL_PARAMS)


def model_from_tables(nodes: DataFrame, params: DataFrame) -> ForestModel:
    """A forest from a node table and a one-row parameter table."""
    p = params.first()
    if p is None:
        raise ValueError("model parameters table has no row")
    return ForestModel(nodes=nodes, n_estimators=p["n_estimators"], sample_size=p["sample_size"],
                       contamination=p["contamination"], seed=p["seed"], offset=p["offset"])


# --- fitting -----------------------------------------------------------------------------------

def _grow_tree(rows: np.ndarray, rng: np.random.Generator, max_depth: int):
    """Yield (node, depth, size, feature, threshold) for one tree; leaves have feature None."""
    stack = [(0, 0, np.arange(rows.shape[0]))]
    while stack:
        node, depth, idx = stack.pop()
        size = len(idx)
        if depth >= max_depth or size <= 1:
            yield node, depth, size, None, None
            continue
        sub = rows[idx]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        candidates = np.flatnonzero(hi > lo)
        if candidates.size == 0:
            yield node, depth, size, None, None
            continue
        f = int(candidates[rng.integers(candidates.size)])
        thr = float(lo[f] + rng.random() * (hi[f] - lo[f]))
        if thr >= hi[f]:
            thr = float(lo[f])
        yield node, depth, size, f, thr
        go_left = sub[:, f] <= thr
        stack.append((2 * node + 2, depth + 1, idx[~go_left]))
        stack.append((2 * node + 1, depth + 1, idx[go_left]))


def _smallest_hashes(hashed: DataFrame, pool: int, n: int) -> DataFrame:
    """The ``pool`` rows with the smallest (hash, id), without shipping a top-k from every partition.

    A top-k sends up to k rows from each input partition to one task. Rows are first kept only
    when their hash lies in the lowest part of the hash range expected to hold about twice
    ``pool`` rows; the k smallest overall lie in that range whenever it holds at least k rows,
    which is checked, and the range doubles otherwise. The result is the same rows either way.
    """
    fraction = 2.0 * pool / max(n, 1)
    while fraction < 1.0:
        upper = int(-(2 ** 63) + fraction * 2.0 ** 64)
        candidates = hashed.where(F.col("_h") < F.lit(upper))
        if candidates.count() >= pool:
            return candidates.orderBy("_h", "_id").limit(pool)
        fraction *= 2.0
    return hashed.orderBy("_h", "_id").limit(pool)


def fit_forest(z: DataFrame, z_columns: Sequence[str], n_estimators: int = S.N_ESTIMATORS,
               max_samples: int = S.MAX_SAMPLE_SIZE, seed: int = S.SEED, n_rows: int | None = None,
               id_column: str = "id") -> ForestModel:
    """Fit the node table on the z-score columns of ``z`` (ids must be unique)."""
    z_columns = list(z_columns)
    n = z.count() if n_rows is None else n_rows
    if n == 0:
        raise ValueError("cannot fit an isolation forest on no rows")
    psi = min(max_samples, n)
    pool = min(n, n_estimators * psi)

    hashed = z.select(F.xxhash64(F.lit(seed), F.col(id_column)).alias("_h"),
                      F.col(id_column).alias("_id"), *z_columns)
    sample = _smallest_hashes(hashed, pool, n)
    # The sample is at most trees * psi rows, so one ordered pass over it is bounded.
    ranked = sample.withColumn("_rank", F.row_number().over(Window.orderBy("_h", "_id")) - 1)
    spark = z.sparkSession
    slots = (spark.range(n_estimators * psi)
             .select((F.col("id") / psi).cast("int").alias("tree"),
                     ((F.col("id") % psi + (F.col("id") / psi).cast("long") * psi) % pool).alias("_rank")))
    return grow_forest(slots.join(ranked, "_rank").select("tree", *z_columns), z_columns, n_estimators, psi, seed)


def grow_forest(members: DataFrame, z_columns: Sequence[str], n_estimators: int, psi: int, seed: int = S.SEED) -> ForestModel:
    """Grow each tree on its own ``members`` (tree, z-scores), at most ``psi`` of them."""
    z_columns, spark = list(z_columns), members.sparkSession
    max_depth = int(math.ceil(math.log2(max(psi, 2))))

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        tree = int(pdf["tree"].iloc[0])
        rng = np.random.default_rng([int(seed) & 0xFFFFFFFF, tree])
        rows = pdf[z_columns].to_numpy(dtype=float)
        out = [(tree, node, depth, size, feat, thr)
               for node, depth, size, feat, thr in _grow_tree(rows, rng, max_depth)]
        frame = pd.DataFrame(out, columns=["tree", "node", "depth", "size", "feature", "threshold"])
        frame["feature"] = frame["feature"].astype("Int32")
        return frame

    grown = members.groupBy("tree").applyInPandas(grow, S.FOREST_NODES)
    # The node table is bounded by trees * 2^(depth + 1) rows, so it is materialised once on the
    # driver: scoring needs it there anyway, and the fitted model no longer depends on its lineage.
    # Arrow transfers both ways keep this cheap.
    pdf = grown.toPandas()
    sent = pdf.assign(feature=pd.to_numeric(pdf["feature"], errors="coerce").astype("float64"),
                      threshold=pd.to_numeric(pdf["threshold"], errors="coerce").astype("float64"))
    nodes = spark.createDataFrame(sent).select(
        F.col("tree").cast("int"), F.col("node").cast("int"), F.col("depth").cast("int"),
        F.col("size").cast("int"),
        F.nanvl("feature", F.lit(None).cast("double")).cast("int").alias("feature"),
        F.nanvl("threshold", F.lit(None).cast("double")).alias("threshold"))
    return ForestModel(nodes=nodes, n_estimators=n_estimators, sample_size=psi,
                       contamination=S.CONTAMINATION, seed=seed, arrays=_dense_forest(pdf))


# --- scoring -----------------------------------------------------------------------------------

def _dense_forest(nodes: pd.DataFrame):
    """Dense per-tree arrays from a node table: split feature (-1 on leaves), threshold (NaN where
    missing) and leaf path length (depth + c(size)), plus the deepest level."""
    tree_ids, tree_index = np.unique(nodes["tree"].to_numpy(dtype=np.int64), return_inverse=True)
    node = nodes["node"].to_numpy(dtype=np.int64)
    width = int(node.max()) + 1
    feat = pd.to_numeric(nodes["feature"], errors="coerce").to_numpy(dtype=float, na_value=np.nan)
    thr = pd.to_numeric(nodes["threshold"], errors="coerce").to_numpy(dtype=float, na_value=np.nan)
    depth = nodes["depth"].to_numpy(dtype=float)
    size = nodes["size"].to_numpy(dtype=float)
    leaf = np.isnan(feat)
    feature = np.full((len(tree_ids), width), -1, dtype=np.int64)
    threshold = np.zeros((len(tree_ids), width), dtype=float)
    leaf_len = np.zeros((len(tree_ids), width), dtype=float)
    feature[tree_index[~leaf], node[~leaf]] = feat[~leaf].astype(np.int64)
    threshold[tree_index[~leaf], node[~leaf]] = thr[~leaf]
    leaf_len[tree_index[leaf], node[leaf]] = depth[leaf] + average_path_length(size[leaf])
    return feature, threshold, leaf_len, int(depth.max())


def forest_arrays(model: ForestModel):
    """Dense arrays of the node table (bounded by trees * 2^(depth+1) rows), collected once."""
    if model.arrays is None:
        pdf = model.nodes.select("tree", "node", "depth", "size", "feature", "threshold").toPandas()
        if pdf.empty:
            raise ValueError("forest has no nodes")
        model.arrays = _dense_forest(pdf)
    return model.arrays


#: Rows that are walked down the trees together, few enough for their places to stay in a core's cache.
_WALKED_ROWS = 256


def raw_scores(values: np.ndarray, feature, threshold, leaf_len, depth: int, sample_size: int) -> np.ndarray:
    """Raw isolation scores of an (n, features) array, walking every tree one level at a time."""
    n, n_features = values.shape
    n_trees, width = feature.shape
    if n == 0:
        return np.zeros(0)
    # Global node index = tree * width + node; children of node k are 2k+1 and 2k+2 in the same tree, and a leaf leads to itself.
    inner, own = feature >= 0, np.arange(n_trees * width).reshape(n_trees, width)
    left = own + np.arange(width) + 1
    next_node = np.stack([np.where(inner, left + 1, own), np.where(inner, left, own)], axis=-1).ravel()
    flat_feature, flat_threshold, flat_len = np.where(inner, feature, 0).ravel(), threshold.ravel(), leaf_len.ravel()
    mean_len = np.empty(n)
    for first in range(0, n, _WALKED_ROWS):
        rows = np.ascontiguousarray(values[first:first + _WALKED_ROWS])
        row_offset = (np.arange(len(rows)) * n_features)[:, None]
        node = np.repeat(own[None, :, 0], len(rows), axis=0)
        for _ in range(depth):
            x = np.take(rows.ravel(), row_offset + np.take(flat_feature, node))
            # Left only when x <= threshold; a missing (NaN) threshold or value goes right.
            node = np.take(next_node, 2 * node + (x <= np.take(flat_threshold, node)))
        mean_len[first:first + len(rows)] = np.take(flat_len, node).mean(axis=1)
    norm = float(average_path_length([sample_size])[0])
    if norm == 0.0:
        return np.full(n, 0.5)
    return np.power(2.0, -mean_len / norm)


def with_raw_score(df: DataFrame, model: ForestModel, z_columns: Sequence[str],
                   output: str = "raw_score") -> DataFrame:
    """Add the raw isolation score computed from ``z_columns`` (Arrow batches, NumPy per batch)."""
    feature, threshold, leaf_len, depth = forest_arrays(model)
    spark = df.sparkSession
    shipped = spark.sparkContext.broadcast((feature, threshold, leaf_len, depth, int(model.sample_size)))

    @pandas_udf("double")
    def score(*cols: pd.Series) -> pd.Series:
        f, t, leaf, d, psi = shipped.value
        values = np.column_stack([c.to_numpy(dtype=float) for c in cols])
        return pd.Series(raw_scores(values, f, t, leaf, d, psi))

    # Marked non-deterministic so the optimizer never copies the call into a pushed-down filter,
    # which would score every row twice.
    return df.withColumn(output, score.asNondeterministic()(*[F.col(c) for c in z_columns]))


def with_anomaly_score(df: DataFrame, model: ForestModel, z_columns: Sequence[str]) -> DataFrame:
    """Add anomaly_score = raw - offset and is_anomaly = 1 when it is above 0."""
    if model.offset is None:
        raise ValueError("the forest has no offset; calibrate it first")
    scored = with_raw_score(df, model, z_columns, "_raw_score")
    return scored.withColumns({
        "anomaly_score": F.col("_raw_score") - F.lit(float(model.offset)),
    }).withColumn("is_anomaly", (F.col("anomaly_score") > 0).cast("int")).drop("_raw_score")


def calibrate(raw: DataFrame, model: ForestModel, contamination: float = S.CONTAMINATION,
              column: str = "raw_score") -> ForestModel:
    """Set the offset to the exact (1 - contamination) quantile of the training rows' raw scores."""
    offset = exact_quantile(raw, column, 1.0 - contamination)
    model.offset = offset
    model.contamination = contamination
    return model
