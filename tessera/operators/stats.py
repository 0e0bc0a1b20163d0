"""Descriptive statistics, correlations, least-squares fits, ANOVA and simple column transforms.

Each statistic for all columns comes from one aggregate; results that need a
distribution function apply it to the aggregated rows only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.distributions import f_pvalue, t_quantile_udf
from tessera.operators.tables import melt


def _stack(wide: DataFrame, structs: list[Column]) -> DataFrame:
    return wide.select(F.inline(F.array(*structs)))


def summary_stats(df: DataFrame, cols: Sequence[str], ddof: int = 1) -> DataFrame:
    """Per column: count of non-null values, mean, deviation (sample by default), min and max."""
    dev = F.stddev_samp if ddof == 1 else F.stddev_pop
    aggs: list[Column] = []
    for i, c in enumerate(cols):
        aggs += [F.count(c).alias(f"n{i}"), F.avg(c).alias(f"m{i}"), dev(c).alias(f"s{i}"),
                 F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}")]
    wide = df.agg(*aggs)
    out = _stack(wide, [F.struct(F.lit(c).alias("column"), F.col(f"n{i}").alias("count"), F.col(f"m{i}").alias("mean"),
                                 F.when(F.col(f"n{i}") >= ddof + 1, F.col(f"s{i}")).alias("stdev"),
                                 F.col(f"lo{i}").cast("double").alias("min"), F.col(f"hi{i}").cast("double").alias("max"))
                        for i, c in enumerate(cols)])
    return out.select("column", F.col("count").cast("long"), "mean", "stdev", "min", "max")


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair, in two modes, from one aggregate.

    ``complete`` uses rows where both values are present; ``everything`` uses all
    rows and is null if either column has a missing value anywhere.  r is null
    below two rows or with a zero variance; r(x, x) is exactly 1 when defined.
    """
    aggs: list[Column] = [F.count_if(F.col(c).isNull()).alias(f"null{i}") for i, c in enumerate(cols)]
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    for i, j in pairs:
        x, y = F.col(cols[i]), F.col(cols[j])
        both = x.isNotNull() & y.isNotNull()
        aggs += [
            F.count_if(both).alias(f"n{i}_{j}"),
            F.covar_pop(x, y).alias(f"c{i}_{j}"),
            F.var_pop(F.when(both, x)).alias(f"vx{i}_{j}"),
            F.var_pop(F.when(both, y)).alias(f"vy{i}_{j}"),
        ]
    wide = df.agg(*aggs)
    structs = []
    for a in range(len(cols)):
        for b in range(len(cols)):
            i, j = min(a, b), max(a, b)
            ok = (F.col(f"n{i}_{j}") >= 2) & (F.col(f"vx{i}_{j}") > 0) & (F.col(f"vy{i}_{j}") > 0)
            pearson = F.col(f"c{i}_{j}") / F.sqrt(F.col(f"vx{i}_{j}") * F.col(f"vy{i}_{j}"))
            r = F.when(ok, F.lit(1.0) if i == j else pearson)
            complete_free = (F.col(f"null{i}") == 0) & (F.col(f"null{j}") == 0)
            structs.append(F.struct(F.lit("complete").alias("mode"), F.lit(cols[a]).alias("x"),
                                    F.lit(cols[b]).alias("y"), r.alias("r")))
            structs.append(F.struct(F.lit("everything").alias("mode"), F.lit(cols[a]).alias("x"),
                                    F.lit(cols[b]).alias("y"), F.when(complete_free, r).alias("r")))
    return _stack(wide, structs).select("mode", "x", "y", F.col("r").cast("double"))


def linear_fit(df: DataFrame, y: str, x: str) -> DataFrame:
    """Ordinary least squares y = intercept + slope * x over rows with both present."""
    ok = F.var_pop(F.when(F.col(y).isNotNull(), F.col(x))) > 0
    return df.agg(
        F.regr_count(y, x).alias("n"),
        F.when(ok, F.regr_intercept(y, x)).alias("intercept"),
        F.when(ok, F.regr_slope(y, x)).alias("slope"),
        F.when(ok, F.regr_r2(y, x)).alias("r_squared"),
    ).select(F.col("n").cast("long"), "intercept", "slope", "r_squared")


def regression_anova(df: DataFrame, y: str, x: str) -> DataFrame:
    """ANOVA table of y on numeric x (one degree of freedom) with the F test's p-value."""
    moments = df.agg(F.regr_count(y, x).alias("n"), F.regr_sxx(y, x).alias("sxx"),
                     F.regr_syy(y, x).alias("syy"), F.regr_sxy(y, x).alias("sxy"))
    ssr = F.when(F.col("sxx") > 0, F.col("sxy") * F.col("sxy") / F.col("sxx"))
    table = moments.select(F.col("n").cast("long").alias("n"), ssr.alias("ssr"), (F.col("syy") - ssr).alias("sse"))
    res_df = F.col("n") - 2
    mse = F.when(res_df > 0, F.col("sse") / res_df)
    fval = F.when(mse > 0, F.col("ssr") / mse)
    rows = table.select(F.inline(F.array(
        F.struct(F.lit("tem").alias("term"), F.lit(1).cast("long").alias("df"), F.col("ssr").alias("sum_sq"),
                 F.col("ssr").alias("mean_sq"), fval.alias("f_value"), res_df.cast("double").alias("_d2")),
        F.struct(F.lit("residuals").alias("term"), res_df.cast("long").alias("df"), F.col("sse").alias("sum_sq"),
                 mse.alias("mean_sq"), F.lit(None).cast("double").alias("f_value"), res_df.cast("double").alias("_d2")),
    )))
    rows = rows.withColumn("term", F.when(F.col("term") == "tem", F.lit(x)).otherwise(F.col("term")))
    p = F.when(F.col("f_value").isNotNull(), f_pvalue(F.col("f_value"), F.lit(1.0), F.col("_d2")))
    return rows.select("term", "df", "sum_sq", "mean_sq", "f_value", p.alias("p_value"))


def attribute_anova(df: DataFrame, y: str, attributes: Sequence[str]) -> DataFrame:
    """One-way analysis of variance of ``y`` by the levels of each attribute, all attributes in one pass.

    Rows where ``y`` or the attribute is null don't count for that attribute.  Sums of squares come from
    each level's centred moments, so large amounts lose no digits.  The F test is null where there is a
    single level, one row a level, or no variation inside levels.
    """
    known = df.filter(F.col(y).isNotNull())
    wide = known.select(F.col(y).cast("double").alias("y"), *[F.col(a).cast("string").alias(a) for a in attributes])
    levels = melt(wide, ["y"], "attribute", "level").filter("level is not null").groupBy("attribute", "level").agg(
        F.count(F.lit(1)).alias("n"), F.avg("y").alias("mean"), F.var_pop("y").alias("var"))
    overall = levels.groupBy("attribute").agg((F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("overall"))
    off = F.col("mean") - F.col("overall")
    sums = levels.join(overall, "attribute").groupBy("attribute").agg(
        (F.count(F.lit(1)) - 1).alias("df_between"), (F.sum("n") - F.count(F.lit(1))).alias("df_within"),
        F.sum(F.col("n") * off * off).alias("ss_between"), F.sum(F.col("n") * F.col("var")).alias("ss_within"))
    f = F.when((F.col("df_between") > 0) & (F.col("df_within") > 0) & (F.col("ss_within") > 0),
               (F.col("ss_between") / F.col("df_between")) / (F.col("ss_within") / F.col("df_within")))
    tested = sums.withColumn("f_value", f)
    p = f_pvalue(F.col("f_value"), F.col("df_between").cast("double"), F.col("df_within").cast("double"))
    return tested.withColumn("p_value", F.when(F.col("f_value").isNotNull(), p))


def group_mean_ci(df: DataFrame, y: str, by: str, level: float = 0.95) -> DataFrame:
    """Per group of ``by`` (null is a group): n, mean of y and a two-sided t interval."""
    agg = df.filter(F.col(y).isNotNull()).groupBy(by).agg(
        F.count(F.lit(1)).alias("n"), F.avg(y).alias("mean"), F.stddev_samp(y).alias("s"))
    q = 1.0 - (1.0 - level) / 2.0
    t = t_quantile_udf(F.lit(q), (F.col("n") - 1).cast("double"))
    half = t * F.col("s") / F.sqrt(F.col("n").cast("double"))
    ok = F.col("n") >= 2
    return agg.select(F.col(by).cast("string").alias("grp"), F.col("n").cast("long"), "mean",
                      F.when(ok, F.col("mean") - half).alias("lower"), F.when(ok, F.col("mean") + half).alias("upper"))


def equal_width_bins(df: DataFrame, col: str, n: int = 20, out: str = "bin") -> DataFrame:
    """Right-closed equal-width bins 1..n between min and max (the minimum falls in bin 1)."""
    rng = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi"))
    lo = rng.select("lo").scalar()
    hi = rng.select("hi").scalar()
    w = (hi - lo) / F.lit(float(n))
    near = F.ceil((F.col(col) - lo) / w)
    # Division may round across an edge, so the edges themselves decide.
    raw = F.when(F.col(col) <= lo + (near - 1) * w, near - 1).when(F.col(col) > lo + near * w, near + 1).otherwise(near)
    binned = F.when(F.col(col).isNull(), F.lit(None)) \
        .when(hi == lo, F.lit(1)) \
        .otherwise(F.least(F.greatest(raw, F.lit(1)), F.lit(n)))
    return df.withColumn(out, binned.cast("int"))


def elementary_symmetric(cols: Sequence[str]) -> list[Column]:
    """Elementary symmetric polynomials d1..dk of the given columns (null if any is null)."""
    from itertools import combinations
    out = []
    for k in range(1, len(cols) + 1):
        terms = []
        for combo in combinations(cols, k):
            prod = F.col(combo[0])
            for c in combo[1:]:
                prod = prod * F.col(c)
            terms.append(prod)
        total = terms[0]
        for t in terms[1:]:
            total = total + t
        out.append(total.alias(f"d{k}"))
    return out


def standardize(df: DataFrame, cols: Sequence[str], center: bool = True, keep: Sequence[str] = ()) -> DataFrame:
    """(value - mean) / sample deviation per column, with statistics from one aggregate."""
    stats = df.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)],
                   *[F.stddev_samp(c).alias(f"s{i}") for i, c in enumerate(cols)])
    out = [F.col(k) for k in keep]
    for i, c in enumerate(cols):
        m = stats.select(f"m{i}").scalar()
        s = stats.select(f"s{i}").scalar()
        num = (F.col(c) - m) if center else F.col(c)
        out.append(F.when(s > 0, num / s).cast("double").alias(c))
    return df.select(*out)


def level_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows per distinct value (null included) of every column, from one aggregate."""
    pairs = F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("level"))
                               for c in cols]))
    return df.select(pairs).groupBy("column", "level").agg(F.count(F.lit(1)).cast("long").alias("count"))


def level_codes(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """The level table: (column, level, code) with codes 1.. in code-point order of non-null values."""
    pairs = F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("level"))
                               for c in cols]))
    levels = df.select(pairs).filter(F.col("level").isNotNull()).distinct()
    w = Window.partitionBy("column").orderBy("level")
    return levels.withColumn("code", F.row_number().over(w).cast("int"))


def encode_levels(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Replace each column by its 1-based level code (null for null).

    The level table is tiny for categorical attributes; the planner broadcasts
    it when its measured size allows, and falls back to a shuffle join otherwise.
    """
    codes = level_codes(df, cols)
    out = df
    for c in cols:
        lut = codes.filter(F.col("column") == c).select(F.col("level").alias(f"_lv_{c}"), F.col("code").alias(f"_code_{c}"))
        out = out.join(lut, out[c].cast("string") == lut[f"_lv_{c}"], "left")
    return out.select(*keep, *[F.col(f"_code_{c}").alias(c) for c in cols], *[x for x in df.columns if x not in cols and x not in keep])
