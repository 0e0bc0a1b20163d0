"""Deal classifiers: will a deal be won, lost or withdrawn?

Features are level codes of categorical attributes (1-based, code-point order)
and days spent in each sales stage (missing stages count 0).  Training rows are
an exact seeded sample of 30,000 deals (all deals when fewer, then every deal
is also a test deal).  Networks are one hidden layer; the support-vector model
is radial with one class against the rest; components are varimax-rotated;
latent classes come from expectation-maximisation over the categories.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.feature import StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.models.kernels import Kernel, decisions, feature_map, fit_machines, landmark_rows, with_features
from tessera.models.networks import column_moments, fit_classifier, load_network, predict_classifier, save_network
from tessera.operators import sampling, stats
from tessera.plans.deals import HOLDOUT_ROWS, SEED, deals
from tessera.session import cut_lineage, path_exists, state_path

CATEGORY_FEATURES = ("primary_competitor", "deal_type", "product_line_name", "service_line", "business_group",
                     "industry_segment")
STAGE_FEATURES = ("deal_type", "days_in_01", "days_in_02", "days_in_03", "days_in_04", "days_in_04a",
                  "days_in_04b", "days_in_05", "days_in_current_stage", "primary_competitor")
STATUSES = ("Lost", "Won", "Withdrawn")
BOOTSTRAP_ROWS = 300000
NEW_SINCE = "2015-01-01 00:00:00"
LATENT_ATTRIBUTES = ("primary_competitor", "deal_type", "product_line_name", "service_line", "business_group",
                     "industry_segment", "industry_vertical")


def _split(df: DataFrame, n: int = HOLDOUT_ROWS, seed: int = SEED) -> DataFrame:
    """Adds ``train``; when every row is drawn, every row is also a test row (``test``)."""
    flagged = sampling.sample_flags(df, ["opp_id"], n, seed, "train")
    total = df.agg(F.count(F.lit(1))).scalar()
    return flagged.withColumn("test", ~F.col("train") | (total <= n))


def category_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deals with the six category codes (rows with a missing category left out) and the status."""
    raw = deals(spark, data_dir)
    coded = stats.encode_levels(raw.select("opp_id", "status", *CATEGORY_FEATURES), CATEGORY_FEATURES,
                                keep=["opp_id", "status"])
    cond = F.lit(True)
    for c in CATEGORY_FEATURES:
        cond = cond & F.col(c).isNotNull()
    return coded.filter(cond).select("opp_id", "status", *[F.col(c).cast("double") for c in CATEGORY_FEATURES])


def stage_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deals with the ten stage features: two category codes and eight stage durations (missing = 0)."""
    raw = deals(spark, data_dir)
    coded = stats.encode_levels(raw, ("deal_type", "primary_competitor"), keep=["opp_id", "status"])
    out = coded.filter(F.col("deal_type").isNotNull() & F.col("primary_competitor").isNotNull())
    return out.select("opp_id", "status", *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c)
                                            for c in STAGE_FEATURES])


# --- category network ----------------------------------------------------------------------

def _category_predictions_path(spark: SparkSession, data_dir: str) -> str:
    return state_path(spark, "tables/deal_category_predictions", os.path.abspath(data_dir))


def _fit_category_network(spark: SparkSession, data_dir: str) -> DataFrame:
    frame = cut_lineage(_split(category_frame(spark, data_dir)))
    train = frame.filter("train")
    model = fit_classifier(train, CATEGORY_FEATURES, "status", hidden=10, decay=0.1, max_iter=10000)
    scored = predict_classifier(model, frame)
    won = model.classes.index("Won") if "Won" in model.classes else None
    p_won = F.get("probability", won) if won is not None else F.lit(0.0)
    out = scored.select("opp_id", "train", "test", F.col("status").alias("actual"),
                        F.col("prediction").alias("predicted"), p_won.alias("p_won"))
    path = _category_predictions_path(spark, data_dir)
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _category_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    path = _category_predictions_path(spark, data_dir)
    if path_exists(spark, f"{path}/_SUCCESS"):
        return spark.read.parquet(path)
    return _fit_category_network(spark, data_dir)


def _accuracy_row(pred: DataFrame) -> DataFrame:
    return pred.agg(F.count_if("train").alias("train_rows"), F.count_if("test").alias("test_rows"),
                    (F.count_if(F.col("test") & (F.col("actual") == F.col("predicted"))) / F.count_if("test"))
                    .alias("accuracy")).select(F.col("train_rows").cast("long"), F.col("test_rows").cast("long"),
                                               "accuracy")


def deal_category_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 10-unit network with weight decay 0.1 on the six category codes; test accuracy."""
    return _accuracy_row(_fit_category_network(spark, data_dir))


def deal_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test deals counted by actual and predicted status."""
    pred = _category_predictions(spark, data_dir).filter("test")
    return pred.groupBy("actual", "predicted").agg(F.count(F.lit(1)).cast("long").alias("count"))


def deal_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per status: test support, precision and recall."""
    pred = _category_predictions(spark, data_dir).filter("test")
    both = pred.select(F.explode(F.array(
        F.struct(F.col("actual").alias("status"), F.lit(1).alias("is_actual"), F.lit(0).alias("is_pred"),
                 (F.col("actual") == F.col("predicted")).cast("int").alias("hit")),
        F.struct(F.col("predicted").alias("status"), F.lit(0).alias("is_actual"), F.lit(1).alias("is_pred"),
                 F.lit(0).alias("hit")))).alias("e")).select("e.*")
    agg = both.groupBy("status").agg(F.sum("is_actual").alias("support"), F.sum("is_pred").alias("predicted"),
                                     F.sum("hit").alias("correct"))
    return agg.select("status", F.col("support").cast("long"),
                      F.when(F.col("predicted") > 0, F.col("correct") / F.col("predicted")).alias("precision"),
                      F.when(F.col("support") > 0, F.col("correct") / F.col("support")).alias("recall"))


def deal_won_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """TPR and FPR of 'probability of Won >= threshold' at every distinct test score."""
    pred = _category_predictions(spark, data_dir).filter("test")
    per_score = pred.groupBy(F.col("p_won").alias("threshold")).agg(
        F.count_if(F.col("actual") == "Won").alias("pos"), F.count_if(F.col("actual") != "Won").alias("neg"))
    totals = pred.agg(F.count_if(F.col("actual") == "Won").alias("P"), F.count_if(F.col("actual") != "Won").alias("N"))
    P = totals.select("P").scalar()
    N = totals.select("N").scalar()
    cum = sampling.running_totals(per_score, "threshold", ["pos", "neg"], descending=True)
    return cum.select("threshold", F.when(P > 0, F.col("pos_cum") / P).alias("tpr"),
                      F.when(N > 0, F.col("neg_cum") / N).alias("fpr"))


# --- stage-duration models -----------------------------------------------------------------

def _stage_network(train: DataFrame, hidden: int, max_iter: int, seed: int = SEED,
                   tol: float = 1e-6) -> tuple[PipelineModel, list[str]]:
    """A fitted network on the stage features, and the statuses behind its class numbers."""
    labels = StringIndexer(inputCol="status", outputCol="_y", stringOrderType="alphabetAsc").fit(train)
    assembled = VectorAssembler(inputCols=list(STAGE_FEATURES), outputCol="_raw")
    scaler = StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True) \
        .fit(assembled.transform(train))
    data = scaler.transform(assembled.transform(labels.transform(train)))
    model = MultilayerPerceptronClassifier(featuresCol="_x", labelCol="_y", layers=[len(STAGE_FEATURES), hidden,
                                           len(labels.labels)], maxIter=max_iter, seed=seed, tol=tol).fit(data)
    return PipelineModel([assembled, scaler, model]), labels.labels


def deal_stage_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 30-unit cross-entropy network on stage features; test and training accuracy."""
    frame = cut_lineage(_split(stage_frame(spark, data_dir)))
    model, labels = _stage_network(frame.filter("train"), 30, 1000)
    scored = model.transform(frame).withColumn("predicted", F.get(F.array(*map(F.lit, labels)), F.col("prediction").cast("int")))
    hit = F.col("status") == F.col("predicted")
    return scored.agg(F.count_if("train").cast("long").alias("train_rows"), F.count_if("test").cast("long").alias("test_rows"),
                      (F.count_if(F.col("test") & hit) / F.count_if("test")).alias("accuracy"),
                      (F.count_if(F.col("train") & hit) / F.count_if("train")).alias("train_accuracy"))


def forecast_new_deals(spark: SparkSession, data_dir: str, since: str = NEW_SINCE) -> DataFrame:
    """Probability that each deal created at or after ``since`` is won, by two networks trained on the older deals.

    One knows the deal's categories, the other its days per sales stage.  A probability is null where a
    category that its network uses is missing.  Both networks are kept with the other models.
    """
    age = cut_lineage(deals(spark, data_dir).select(
        "opp_id", "status", (F.col("created_at") >= F.lit(since).cast("timestamp_ntz")).alias("new")))
    side = age.select("opp_id", "new")
    categories = cut_lineage(category_frame(spark, data_dir).join(side, "opp_id"))
    stages = cut_lineage(stage_frame(spark, data_dir).join(side, "opp_id"))
    path = state_path(spark, "models/new_deals", os.path.abspath(data_dir), since)

    save_network(spark, fit_classifier(categories.where("NOT new"), CATEGORY_FEATURES, "status", hidden=10, decay=0.1,
                                       max_iter=10000), f"{path}-categories")
    network = load_network(spark, f"{path}-categories")
    by_category = predict_classifier(network, categories.where("new")).select(
        "opp_id", _share_of("Won", F.col("probability"), network.classes).alias("won_by_category"))

    fitted, statuses = _stage_network(stages.where("NOT new"), 30, 1000)
    fitted.write().overwrite().save(f"{path}-stages")
    by_stages = PipelineModel.load(f"{path}-stages").transform(stages.where("new")).select(
        "opp_id", _share_of("Won", vector_to_array("probability"), statuses).alias("won_by_stages"))
    return age.where("new").select("opp_id", "status").join(by_category, "opp_id", "left").join(by_stages, "opp_id", "left")


def _share_of(status: str, probabilities: Column, statuses: list[str]) -> Column:
    """The probability of one status, 0 if the network never met it."""
    return F.get(probabilities, statuses.index(status)) if status in statuses else F.lit(0.0)


def deal_stage_bootstrap_network(spark: SparkSession, data_dir: str, n: int = BOOTSTRAP_ROWS) -> DataFrame:
    """The stage network trained on 300,000 rows drawn with replacement from the training deals."""
    frame = cut_lineage(_split(stage_frame(spark, data_dir)))
    train = frame.filter("train")
    counts = sampling.bootstrap_counts(train, ["opp_id"], n, SEED + 1)
    # A deal drawn k times counts k times in the loss, which is the same as k copies of its row.
    drawn = cut_lineage(counts.withColumn("copies", F.col("copies").cast("double")))
    # n draws hit at most n deals, however many there are.
    model = fit_classifier(drawn, STAGE_FEATURES, "status", hidden=30, max_iter=4000, weight="copies", bounded=True)
    scored = predict_classifier(model, frame.filter("test")).withColumnRenamed("prediction", "predicted")
    return scored.agg(F.lit(n).cast("long").alias("bootstrap_rows"), F.count(F.lit(1)).cast("long").alias("test_rows"),
                      F.avg((F.col("status") == F.col("predicted")).cast("double")).alias("accuracy"))


def deal_stage_svm(spark: SparkSession, data_dir: str, landmarks: int = 300) -> DataFrame:
    """Radial (gamma 1/10, cost 1) one-against-rest machines on standardised stage features."""
    frame = cut_lineage(_split(stage_frame(spark, data_dir)))
    train = frame.filter("train")
    feats = list(STAGE_FEATURES)
    mean, sd = column_moments(train, feats)
    lm = landmark_rows(train, ["opp_id"], feats, landmarks, SEED)
    fmap = feature_map(Kernel("radial", gamma=1.0 / len(feats)), mean, sd, lm)
    mapped = cut_lineage(with_features(frame, [fmap], raw_cols=feats))
    classes = [r[0] for r in mapped.filter("train").select("status").distinct().orderBy("status").collect()]
    model = fit_machines(mapped.filter("train"), ["_phi0"], [fmap.dim], "status", "ovr", cost=1.0, classes=classes)
    scored = decisions(model, mapped, 0, "_phi0")
    names = F.array(*[F.lit(c) for c in classes])
    best = F.array_position("decision", F.array_max("decision")) - 1
    scored = scored.withColumn("predicted", F.get(names, best.cast("int")))
    return scored.agg(F.count_if("train").cast("long").alias("train_rows"), F.count_if("test").cast("long").alias("test_rows"),
                      (F.count_if(F.col("test") & (F.col("status") == F.col("predicted"))) / F.count_if("test"))
                      .alias("accuracy"))


# --- components and latent classes ---------------------------------------------------------

def varimax(loadings: np.ndarray, normalize: bool = True, max_iter: int = 1000, tol: float = 1e-10) -> np.ndarray:
    """Varimax rotation (Kaiser 1958) of a features x components loading matrix."""
    lam = loadings.copy()
    h = np.sqrt((lam ** 2).sum(axis=1))
    h[h == 0] = 1.0
    if normalize:
        lam = lam / h[:, None]
    p, k = lam.shape
    rot = np.eye(k)
    crit = 0.0
    for _ in range(max_iter):
        z = lam @ rot
        b = lam.T @ (z ** 3 - z @ np.diag((z ** 2).sum(axis=0)) / p)
        u, s, vt = np.linalg.svd(b)
        rot = u @ vt
        new = s.sum()
        if new < crit * (1 + tol):
            break
        crit = new
    out = lam @ rot
    return out * h[:, None] if normalize else out


def deal_stage_components(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Three varimax-rotated principal components of the ten stage features, with communalities.

    The correlation matrix is one aggregate (10 x 10 reduced statistics); the
    eigen-decomposition and rotation act on that matrix only.
    """
    frame = stage_frame(spark, data_dir)
    feats = list(STAGE_FEATURES)
    corr = stats.correlation_matrix(frame, feats).filter(F.col("mode") == "complete").collect()
    idx = {f: i for i, f in enumerate(feats)}
    mat = np.eye(len(feats))
    for r in corr:
        mat[idx[r["x"]], idx[r["y"]]] = r["r"] if r["r"] is not None else (1.0 if r["x"] == r["y"] else 0.0)
    vals, vecs = np.linalg.eigh(mat)
    order = np.argsort(vals)[::-1][:k]
    loadings = vecs[:, order] * np.sqrt(np.maximum(vals[order], 0.0))
    rotated = varimax(loadings)
    rows = [(f, *[float(v) for v in rotated[i]], float((rotated[i] ** 2).sum())) for i, f in enumerate(feats)]
    return spark.createDataFrame(rows, "feature string, rc1 double, rc2 double, rc3 double, h2 double")


def deal_latent_classes(spark: SparkSession, data_dir: str, k: int = 3, max_iter: int = 3000,
                        tol: float = 1e-7) -> DataFrame:
    """Three latent classes of deals from their categorical attributes, by expectation-maximisation.

    Parameters are class shares and per-class level probabilities of each
    attribute (missing values ignored).  Each pass broadcasts them; partitions
    return posterior-weighted level counts and the log likelihood; the driver
    normalises.  Output: each deal's most likely class (1..k), its posterior
    probabilities and the final mean log likelihood.
    """
    raw = deals(spark, data_dir)
    attrs = list(LATENT_ATTRIBUTES)
    coded = cut_lineage(stats.encode_levels(raw.select("opp_id", *attrs), attrs, keep=["opp_id"]))
    levels = [int(coded.agg(F.max(a)).first()[0] or 0) for a in attrs]
    rng = np.random.default_rng(SEED)
    share = np.full(k, 1.0 / k)
    probs = [rng.dirichlet(np.ones(m), size=k) for m in levels]
    data = coded.select(*attrs).persist()
    schema = T.StructType([T.StructField("s", T.ArrayType(T.DoubleType()))])
    sizes = [k * m for m in levels]

    def posteriors(pdf, share, probs):
        logp = np.tile(np.log(share), (len(pdf), 1))
        for a, p in zip(attrs, probs):
            v = pdf[a].to_numpy()
            ok = ~pd.isna(v)
            codes = np.where(ok, np.nan_to_num(v.astype(float)), 1).astype(int) - 1
            logp += np.where(ok[:, None], np.log(np.maximum(p[:, codes].T, 1e-300)), 0.0)
        mx = logp.max(axis=1, keepdims=True)
        post = np.exp(logp - mx)
        tot = post.sum(axis=1, keepdims=True)
        return post / tot, (mx[:, 0] + np.log(tot[:, 0]))

    prev = -np.inf
    for _ in range(max_iter):
        bc = spark.sparkContext.broadcast((share, probs))

        def part(batches):
            sh, pr = bc.value
            acc = np.zeros(k + sum(sizes) + 1)
            for pdf in batches:
                if not len(pdf):
                    continue
                post, ll = posteriors(pdf, sh, pr)
                acc[:k] += post.sum(axis=0)
                off = k
                for a, m in zip(attrs, levels):
                    v = pdf[a].to_numpy()
                    ok = ~pd.isna(v)
                    cnt = np.zeros((k, m))
                    if ok.any():
                        codes = v[ok].astype(int) - 1
                        for j in range(k):
                            cnt[j] += np.bincount(codes, weights=post[ok, j], minlength=m)
                    acc[off:off + k * m] += cnt.ravel()
                    off += k * m
                acc[-1] += ll.sum()
            yield pd.DataFrame({"s": [acc.tolist()]})

        total = np.sum([np.asarray(r["s"]) for r in data.mapInPandas(part, schema).collect()], axis=0)
        bc.unpersist()
        share = total[:k] / max(total[:k].sum(), 1e-300)
        off = k
        new_probs = []
        for m in levels:
            cnt = total[off:off + k * m].reshape(k, m) + 1e-12
            new_probs.append(cnt / cnt.sum(axis=1, keepdims=True))
            off += k * m
        probs = new_probs
        ll = total[-1]
        if np.isfinite(prev) and abs(ll - prev) <= tol * abs(prev):
            break
        prev = ll
    data.unpersist()
    out_schema = T.StructType([T.StructField("latent_class", T.IntegerType()),
                               T.StructField("posterior", T.ArrayType(T.DoubleType())),
                               T.StructField("log_likelihood", T.DoubleType())])
    final_share, final_probs = share, probs

    @F.pandas_udf(out_schema)
    def assign(*cols: pd.Series) -> pd.DataFrame:
        pdf = pd.concat(cols, axis=1)
        pdf.columns = attrs
        post, ll = posteriors(pdf, final_share, final_probs)
        return pd.DataFrame({"latent_class": (post.argmax(axis=1) + 1).astype("int32"), "posterior": list(post),
                             "log_likelihood": ll})

    return coded.select("opp_id", assign(*[F.col(a) for a in attrs]).alias("a")).select(
        "opp_id", "a.latent_class", "a.posterior", "a.log_likelihood")
