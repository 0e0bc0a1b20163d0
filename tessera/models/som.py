"""Supervised self-organising maps trained in batch mode on Spark.

The codebook of every unit joins a feature part and a one-hot class part.
Each pass broadcasts the codebook; every partition finds each row's
best-matching unit (on both parts, equally weighted) and sums the rows into
the units with hexagonal-grid neighbourhood weights; the driver divides the
summed vectors by the summed weights (units x dimensions, never rows).  The
neighbourhood radius shrinks linearly over the passes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.sampling import sample_flags


def hex_grid(rows: int, cols: int) -> np.ndarray:
    """Unit coordinates of a hexagonal grid (odd rows shifted by half a unit)."""
    return np.array([[c + 0.5 * (r % 2), r * np.sqrt(3) / 2] for r in range(rows) for c in range(cols)])


@dataclass
class SupervisedMap:
    grid: np.ndarray
    features: np.ndarray
    classes_part: np.ndarray
    classes: list
    mean: np.ndarray
    sd: np.ndarray

    def best_units(self, x: np.ndarray) -> np.ndarray:
        xs = (x - self.mean) / self.sd
        d = (xs * xs).sum(1)[:, None] + (self.features ** 2).sum(1)[None, :] - 2 * xs @ self.features.T
        return d.argmin(axis=1)


def fit_supervised_som(df: DataFrame, vec_col: str, label: str, classes: list, mean: np.ndarray, sd: np.ndarray,
                       rows: int = 5, cols: int = 5, passes: int = 40, seed: int = 1) -> SupervisedMap:
    spark = df.sparkSession
    units = rows * cols
    grid = hex_grid(rows, cols)
    gdist = np.sqrt(((grid[:, None, :] - grid[None, :, :]) ** 2).sum(-1))
    index = {c: i for i, c in enumerate(classes)}
    k = len(classes)
    init = sample_flags(df.select("vec_id", vec_col, label), ["vec_id"], units, seed, "_init").filter("_init") \
        .collect()
    feat = np.array([(np.asarray(r[vec_col], float) - mean) / sd for r in init])
    onehot = np.zeros((len(init), k))
    for i, r in enumerate(init):
        onehot[i, index[r[label]]] = 1.0
    if len(init) < units:
        reps = int(np.ceil(units / max(len(init), 1)))
        feat, onehot = np.tile(feat, (reps, 1))[:units], np.tile(onehot, (reps, 1))[:units]
    data = df.select(vec_col, label).persist(StorageLevel.MEMORY_AND_DISK)
    dim = feat.shape[1]
    out_schema = T.StructType([T.StructField("sums", T.ArrayType(T.DoubleType()))])
    start_radius = gdist.max() * 2.0 / 3.0
    for t in range(passes):
        radius = max(start_radius * (1 - t / max(passes - 1, 1)), 0.5)
        h = np.exp(-(gdist ** 2) / (2 * radius ** 2))
        bc = spark.sparkContext.broadcast((feat, onehot, h))

        def part(batches):
            f_cb, c_cb, hh = bc.value
            acc = np.zeros((units, dim + k + 1))
            for pdf in batches:
                if not len(pdf):
                    continue
                x = (np.vstack(pdf[vec_col].to_numpy()).astype(float) - mean) / sd
                y = np.zeros((len(pdf), k))
                y[np.arange(len(pdf)), [index[v] for v in pdf[label]]] = 1.0
                dx = (x * x).sum(1)[:, None] + (f_cb ** 2).sum(1)[None, :] - 2 * x @ f_cb.T
                dy = (y * y).sum(1)[:, None] + (c_cb ** 2).sum(1)[None, :] - 2 * y @ c_cb.T
                dist = 0.5 * dx / max(dim, 1) + 0.5 * dy / max(k, 1)
                bmu = dist.argmin(axis=1)
                wts = hh[bmu]
                acc[:, :dim] += wts.T @ x
                acc[:, dim:dim + k] += wts.T @ y
                acc[:, -1] += wts.sum(axis=0)
            yield pd.DataFrame({"sums": [acc.ravel().tolist()]})

        parts = data.mapInPandas(part, out_schema).collect()
        bc.unpersist()
        total = np.sum([np.asarray(r["sums"]) for r in parts], axis=0).reshape(units, dim + k + 1)
        w = total[:, -1:]
        ok = w[:, 0] > 0
        feat[ok] = total[ok, :dim] / w[ok]
        onehot[ok] = total[ok, dim:dim + k] / w[ok]
    data.unpersist()
    return SupervisedMap(grid, feat, onehot, classes, mean, sd)


def som_predict(model: SupervisedMap, df: DataFrame, vec_col: str) -> DataFrame:
    """Adds ``unit`` (best match on features) and ``prediction`` (that unit's heaviest class)."""
    schema = T.StructType([T.StructField("unit", T.IntegerType()), T.StructField("prediction", T.IntegerType())])
    best_class = np.array([model.classes[i] for i in model.classes_part.argmax(axis=1)])

    @F.pandas_udf(schema)
    def assign(vecs: pd.Series) -> pd.DataFrame:
        x = np.vstack(vecs.to_numpy()).astype(float)
        u = model.best_units(x)
        return pd.DataFrame({"unit": u.astype("int32"), "prediction": best_class[u].astype("int32")})

    return df.withColumn("_a", assign(F.col(vec_col))).select("*", "_a.unit", "_a.prediction").drop("_a")
