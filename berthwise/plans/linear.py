"""Least-squares berth-time models: fit, scoring, residual diagnostics, inference and attributions."""

from __future__ import annotations

import json
import math

import numpy as np
from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from berthwise.functions.distributions import (
    chi2_sf_2,
    f_sf,
    normal_quantile_col,
    normal_sf,
    t_quantile,
    t_sf_two_sided,
)
from berthwise.operators import least_squares as lsq
from berthwise.operators.histograms import bin_index
from berthwise.operators.metrics import regression_metrics
from berthwise.operators.quantiles import quantile_columns
from berthwise.plans import features as fx
from berthwise.plans.modelling import ModellingData, modelling_data
from berthwise.session import state_path

TARGET = fx.TARGET
FEATURES = fx.FEATURES


def fit_on(df: DataFrame, features: list[str] = FEATURES) -> lsq.LinearFit:
    return lsq.fit(df, features, TARGET)


def fitted(md: ModellingData) -> lsq.LinearFit:
    """The linear model on the training rows (memoised on the modelling inputs)."""
    cached = getattr(md, "_linear_fit", None)
    if cached is None:
        cached = fit_on(md.train())
        md._linear_fit = cached
    return cached


def save_linear(spark: SparkSession, path: str, model: lsq.LinearFit, book: DataFrame) -> None:
    """Store coefficients (as JSON text in a one-row table) and the codebook side by side."""
    payload = json.dumps({"terms": model.terms, "coefficients": [float(c) for c in model.coefficients]})
    spark.createDataFrame([(payload,)], "model string").coalesce(1).write.mode("overwrite").parquet(f"{path}/coefficients")
    book.write.mode("overwrite").parquet(f"{path}/codebook")


def load_linear(spark: SparkSession, path: str) -> tuple[lsq.LinearFit, DataFrame]:
    payload = json.loads(spark.read.parquet(f"{path}/coefficients").first()["model"])
    k = len(payload["terms"])
    empty = lsq.GramStats(payload["terms"], 0, np.zeros((k, k)), np.zeros(k), 0.0, 0.0)
    model = lsq.LinearFit(payload["terms"], np.array(payload["coefficients"]), empty)
    return model, spark.read.parquet(f"{path}/codebook")


def linear_model_path(spark: SparkSession, data_dir: str) -> str:
    return state_path(spark, data_dir, "models", "linear")


def fit_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of least squares on the training rows; the model is saved with its codebook."""
    md = modelling_data(spark, data_dir)
    model = fitted(md)
    save_linear(spark, linear_model_path(spark, data_dir), model, md.book)
    return spark.createDataFrame(
        [(t, float(c)) for t, c in zip(model.terms, model.coefficients)], "term string, coefficient double"
    )


def holdout_residuals(md: ModellingData) -> DataFrame:
    model = fitted(md)
    return md.test().select(
        "call_id",
        F.col(TARGET).alias("actual"),
        model.prediction().alias("predicted"),
    ).withColumn("residual", F.col("actual") - F.col("predicted"))


def residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    return holdout_residuals(modelling_data(spark, data_dir))


def berth_time_metrics_by_terminal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out quality of the linear model per terminal, plus an '(all)' row."""
    md = modelling_data(spark, data_dir)
    res = holdout_residuals(md).join(md.names("terminal_name"), "call_id")
    per_terminal = regression_metrics(res, "actual", "predicted", ["terminal_name"])
    overall = regression_metrics(res, "actual", "predicted").select(
        F.lit("(all)").alias("terminal_name"), "rows", "mse", "rmse", "r2"
    )
    return per_terminal.unionByName(overall)


def cross_validate(train_with_folds: DataFrame, k: int, features: list[str] = FEATURES) -> list[tuple[int, int, float]]:
    """Per fold: refit without it, score it.

    One grouped Gram aggregate gives every fold's pieces; the fit without fold f
    is the total minus fold f, so the k refits cost one pass, and the scoring of
    all folds is a second one. No row reaches the driver.
    """
    per_fold = lsq.gram_by(train_with_folds, features, TARGET, "fold")
    total_xtx = sum(g.xtx for g in per_fold.values())
    total_xty = sum(g.xty for g in per_fold.values())
    models = {}
    for f in range(k):
        g = per_fold.get(f)
        if g is None:
            continue
        stats = lsq.GramStats(g.names, 0, total_xtx - g.xtx, total_xty - g.xty, 0.0, 0.0)
        models[f] = lsq.solve(stats)
    prediction = F.lit(None).cast("double")
    for f, model in models.items():
        prediction = F.when(F.col("fold") == f, model.prediction()).otherwise(prediction)
    scored = train_with_folds.select("fold", F.col(TARGET).alias("actual"), prediction.alias("predicted"))
    out = []
    for row in regression_metrics(scored, "actual", "predicted", ["fold"]).collect():
        out.append((int(row["fold"]), int(row["rows"]), row["r2"]))
    return sorted(out)


def cross_validate_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    md = modelling_data(spark, data_dir)
    folds = cross_validate(md.train_with_folds(), fx.FOLDS)
    rows = [(f, n, r2) for f, n, r2 in folds]
    scores = [r2 for _, _, r2 in folds if r2 is not None]
    total = sum(n for _, n, _ in folds)
    rows.append((-1, total, float(np.mean(scores)) if scores else None))
    return spark.createDataFrame(rows, "fold int, rows bigint, r2 double")


def _residual_moments(df: DataFrame, model: lsq.LinearFit) -> dict[str, float]:
    e = F.col(TARGET) - model.prediction()
    row = df.select(e.alias("e")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("e").alias("s1"),
        F.sum(F.col("e") ** 2).alias("s2"),
        F.sum(F.col("e") ** 3).alias("s3"),
        F.sum(F.col("e") ** 4).alias("s4"),
    ).first()
    return {k: float(row[k] or 0.0) for k in ("n", "s1", "s2", "s3", "s4")}


def ols_coefficients_table(md: ModellingData) -> tuple[lsq.LinearFit, list[tuple]]:
    frame = md.frame
    model = fit_on(frame)
    stats = model.stats
    n, k = stats.n, len(model.terms)
    mom = _residual_moments(frame, model)
    sse = mom["s2"]
    df_resid = n - k
    s2 = sse / df_resid if df_resid > 0 else math.nan
    cov_diag = np.diag(lsq.gram_pinv(stats.xtx)) * s2
    tq = t_quantile(0.975, df_resid) if df_resid > 0 else math.nan
    rows = []
    for term, est, var in zip(model.terms, model.coefficients, cov_diag):
        se = math.sqrt(var) if var >= 0 else math.nan
        t = est / se if se > 0 else math.nan
        p = t_sf_two_sided(t, df_resid) if not math.isnan(t) else math.nan
        values = (est, se, t, p, est - tq * se, est + tq * se)
        rows.append((term, *[float(v) for v in values]))
    return model, rows


def ols_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimates, standard errors, t, p and 95% intervals of least squares on every modelling row."""
    _, rows = ols_coefficients_table(modelling_data(spark, data_dir))
    return spark.createDataFrame(
        rows,
        "term string, estimate double, std_error double, t_value double, p_value double, ci_low double, ci_high double",
    )


def _durbin_watson_parts(batches):
    """One row per task: its first and last residual and the squared steps between."""
    import pandas as pd

    first, last, inner = None, 0.0, 0.0
    for pdf in batches:
        if len(pdf) == 0:
            continue
        e = pdf["e"].to_numpy()
        if first is None:
            first = (int(pdf["call_id"].iloc[0]), float(e[0]))
            last = first[1]
        d = np.diff(e, prepend=last)
        inner += float(np.dot(d, d))
        last = float(e[-1])
    if first is not None:
        yield pd.DataFrame({"first_id": [first[0]], "first_e": [first[1]], "last_e": [last], "inner": [inner]})


def durbin_watson(df: DataFrame, residual: str = "e", order: str = "call_id") -> float:
    """Durbin-Watson statistic with residuals in ``order``.

    Rows are range-partitioned and sorted by ``order``; each task sums its own
    squared successive differences and reports its first and last residual, and
    the driver adds the differences across task boundaries (one row per task).
    """
    ranged = df.select(F.col(order).alias("call_id"), F.col(residual).alias("e"))
    parts_schema = T.StructType(
        [
            T.StructField("first_id", T.LongType()),
            T.StructField("first_e", T.DoubleType()),
            T.StructField("last_e", T.DoubleType()),
            T.StructField("inner", T.DoubleType()),
        ]
    )
    parts = (
        ranged.repartitionByRange("call_id")
        .sortWithinPartitions("call_id")
        .mapInPandas(_durbin_watson_parts, parts_schema)
        .collect()
    )
    parts.sort(key=lambda r: r["first_id"])
    num = sum(p["inner"] for p in parts)
    for a, b in zip(parts, parts[1:]):
        num += (b["first_e"] - a["last_e"]) ** 2
    den = df.agg(F.sum(F.col(residual) ** 2)).first()[0]
    return num / den if den else math.nan


def _skew_test(skew: float, n: float) -> float:
    """D'Agostino's (1970) normal score of a sample skewness: a Johnson S_U transformation."""
    variance = 6.0 * (n - 2) / ((n + 1) * (n + 3))
    fourth = 3.0 * (n**2 + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    w_squared = math.sqrt(2.0 * fourth - 2.0) - 1.0
    scale = math.sqrt((w_squared - 1.0) / 2.0)
    return math.asinh(skew / math.sqrt(variance) * scale) / math.sqrt(math.log(w_squared) / 2.0)


def _kurtosis_test(kurt: float, n: float) -> float:
    """Anscombe and Glynn's (1983) normal score of a sample kurtosis: a cube-root transformation."""
    mean = 3.0 * (n - 1) / (n + 1)
    variance = 24.0 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    third = 6.0 * (n**2 - 5 * n + 2) / ((n + 7) * (n + 9)) * math.sqrt(6.0 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    freedom = 6.0 + 8.0 / third * (2.0 / third + math.hypot(1.0, 2.0 / third))
    ratio = (1.0 - 2.0 / freedom) / (1.0 + (kurt - mean) / math.sqrt(variance) * math.sqrt(2.0 / (freedom - 4.0)))
    spread = 2.0 / (9.0 * freedom)
    return float((1.0 - spread - np.cbrt(ratio)) / math.sqrt(spread))


def ols_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-model fit statistics and residual tests of least squares on every modelling row."""
    md = modelling_data(spark, data_dir)
    frame = md.frame
    model = fit_on(frame)
    stats = model.stats
    n, k = stats.n, len(model.terms)
    mom = _residual_moments(frame, model)
    sse = mom["s2"]
    ybar = stats.sum_y / n
    sst = stats.yty - n * ybar * ybar
    r2 = 1 - sse / sst if sst > 0 else math.nan
    df_model, df_resid = k - 1, n - k
    adj = 1 - (1 - r2) * (n - 1) / df_resid if df_resid > 0 else math.nan
    f_stat = (r2 / df_model) / ((1 - r2) / df_resid) if df_model > 0 and df_resid > 0 and r2 < 1 else math.nan
    f_p = f_sf(f_stat, df_model, df_resid)
    ll = -n / 2.0 * (math.log(2 * math.pi) + math.log(sse / n) + 1)
    mean_e = mom["s1"] / n
    m2 = mom["s2"] / n - mean_e**2
    m3 = mom["s3"] / n - 3 * mean_e * mom["s2"] / n + 2 * mean_e**3
    m4 = mom["s4"] / n - 4 * mean_e * mom["s3"] / n + 6 * mean_e**2 * mom["s2"] / n - 3 * mean_e**4
    skew = m3 / m2**1.5 if m2 > 0 else math.nan
    kurt = m4 / m2**2 if m2 > 0 else math.nan
    try:
        z_s, z_k = _skew_test(skew, n), _kurtosis_test(kurt, n)
        omnibus = z_s**2 + z_k**2
    except (ValueError, ZeroDivisionError):
        omnibus = math.nan
    jb = n / 6.0 * (skew**2 + (kurt - 3) ** 2 / 4.0)
    res = frame.select("call_id", (F.col(TARGET) - model.prediction()).alias("e"))
    dw = durbin_watson(res)
    eig = np.linalg.eigvalsh(stats.xtx)
    cond = math.sqrt(eig.max() / eig.min()) if eig.min() > 0 else math.inf
    row = (
        n, df_model, df_resid, r2, adj, f_stat, f_p, ll, -2 * ll + 2 * k, -2 * ll + k * math.log(n),
        skew, kurt, omnibus, chi2_sf_2(omnibus) if not math.isnan(omnibus) else math.nan,
        jb, chi2_sf_2(jb), dw, cond,
    )
    schema = (
        "n bigint, df_model int, df_resid bigint, r2 double, adj_r2 double, f_stat double, f_pvalue double, "
        "log_likelihood double, aic double, bic double, skew double, kurtosis double, omnibus double, "
        "omnibus_pvalue double, jarque_bera double, jb_pvalue double, durbin_watson double, condition_number double"
    )
    return spark.createDataFrame([tuple(float(v) if isinstance(v, np.floating) else v for v in row)], schema)


def linear_shap_of(md: ModellingData) -> DataFrame:
    """phi_j = beta_j (x_j - mean of x_j over training rows), one row per (test call, feature)."""
    model = fitted(md)
    coefs = model.coefficient_map()
    means = md.train().agg(*[F.avg(f).alias(f) for f in FEATURES]).first().asDict()
    base = coefs["intercept"] + sum(coefs[f] * means[f] for f in FEATURES)
    pairs = [
        F.struct(
            F.lit(f).alias("feature"),
            F.col(f).cast("double").alias("value"),
            (F.lit(coefs[f]) * (F.col(f).cast("double") - F.lit(means[f]))).alias("phi"),
        )
        for f in FEATURES
    ]
    return (
        md.test()
        .select("call_id", F.explode(F.array(*pairs)).alias("p"))
        .select("call_id", "p.feature", "p.value", "p.phi", F.lit(base).alias("base_value"))
    )


def linear_shap(spark: SparkSession, data_dir: str) -> DataFrame:
    return linear_shap_of(modelling_data(spark, data_dir))


def summarize_attributions(shap: DataFrame) -> DataFrame:
    """Per feature: mean |phi|, phi percentiles, covariance of phi with the value, and a rank."""
    per = shap.groupBy("feature").agg(
        F.avg(F.abs("phi")).alias("mean_abs_phi"), F.covar_pop("phi", "value").alias("covariance")
    )
    spread = quantile_columns(shap, "phi", {"p05": 0.05, "p50": 0.5, "p95": 0.95}, ["feature"])
    per = per.join(spread, "feature").select("feature", "mean_abs_phi", "p05", "p50", "p95", "covariance")
    from pyspark.sql.window import Window

    # fourteen rows: the ranking window is over the per-feature summary only
    w = Window.orderBy(F.desc("mean_abs_phi"), F.asc("feature"))
    return per.withColumn("rank", F.row_number().over(w).cast("int"))


def shap_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features ranked by their attributions in the linear model."""
    return summarize_attributions(linear_shap(spark, data_dir))


def qq_points(res: DataFrame) -> DataFrame:
    """``res`` with ``i``, the 1-based place of its residual, and ``theoretical``, the normal quantile there.

    Ties go by call_id. The i-th of n stands for the share (i - 0.3175) / (n + 0.365), the last for
    0.5^(1/n) and the first for 1 - 0.5^(1/n).
    """
    from berthwise.operators.ordering import value_positions

    n = res.count()
    i = F.col("position") + 1
    end = 0.5 ** (1.0 / max(n, 1))
    share = F.when(i == n, F.lit(end)).when(i == 1, F.lit(1 - end)).otherwise((i - F.lit(0.3175)) / F.lit(n + 0.365))
    placed = value_positions(res, "residual", "call_id", n)
    return placed.withColumn("i", i.cast("bigint")).withColumn("theoretical", normal_quantile_col(share)).drop("position")


def qq_line(points: DataFrame) -> DataFrame:
    """Slope, intercept and correlation ``r`` of the residuals over their normal quantiles, in one row."""
    return points.agg(
        F.regr_slope("residual", "theoretical").alias("slope"),
        F.regr_intercept("residual", "theoretical").alias("intercept"),
        F.corr("residual", "theoretical").alias("r"),
    )


def normal_qq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered hold-out residuals against their normal quantiles, with the fitted line."""
    points = qq_points(residuals(spark, data_dir).select("call_id", "residual"))
    line = qq_line(points).first()
    return points.select(
        "i",
        "theoretical",
        F.col("residual").alias("ordered"),
        *[F.lit(line[c]).cast("double").alias(c) for c in ("slope", "intercept", "r")],
    )


def binned_fit(res: DataFrame, bins: int = 30) -> DataFrame:
    """Counts of (actual bin, predicted bin) over [lo, hi] of both, with the identity line's ends."""
    b = res.agg(
        F.least(F.min("actual"), F.min("predicted")).alias("lo"),
        F.greatest(F.max("actual"), F.max("predicted")).alias("hi"),
    ).first()
    low, high = (F.lit(b[end]).cast("double") for end in ("lo", "hi"))
    width = (high - low) / F.lit(bins)
    return (
        res.select(
            bin_index(F.col("actual"), low, width, bins).alias("bin_actual"),
            bin_index(F.col("predicted"), low, width, bins).alias("bin_predicted"),
        )
        .groupBy("bin_actual", "bin_predicted")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("*", low.alias("lo"), high.alias("hi"))
    )


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    return binned_fit(residuals(spark, data_dir))


def compare_predictions(spark: SparkSession, data_dir: str, first: int = 20, last: int = 15) -> DataFrame:
    """Actual and predicted hours of the first and last hold-out calls in call_id order."""
    from pyspark.sql.window import Window

    res = residuals(spark, data_dir)
    n = res.count()
    head = res.orderBy("call_id").limit(first)
    tail = res.orderBy(F.desc("call_id")).limit(last)
    # at most first + last rows: the windows below run over this small frame only
    picked = head.unionByName(tail).distinct()
    ranked = picked.withColumn("_r", F.row_number().over(Window.orderBy("call_id"))).withColumn(
        "_m", F.count(F.lit(1)).over(Window.partitionBy())
    )
    position = F.when(F.col("_r") <= F.lit(min(first, n)), F.col("_r")).otherwise(
        F.lit(n) - (F.col("_m") - F.col("_r"))
    )
    return ranked.select(
        position.cast("bigint").alias("position"),
        "call_id",
        F.exp("actual").alias("true_value"),
        F.exp("predicted").alias("predicted_value"),
    )


# ---------------------------------------------------------------- cross-validation with per-fold encoding


def fold_encoded_linear_estimator(features: list[str] = FEATURES, categorical: list[str] = fx.CATEGORICAL) -> Pipeline:
    """Encode, assemble, scale and fit least squares as one MLlib estimator.

    Categories get codes in ascending binary order of the values the estimator is
    fitted on; values it never saw get the next code, as the stored codebook does.
    Scaling does not change an unpenalised fit's predictions, but fitting it
    inside the estimator keeps every statistic to the rows being fitted.
    """
    coded = {c: f"_code_{c}" for c in categorical if c in features}
    indexer = StringIndexer(
        inputCols=list(coded), outputCols=list(coded.values()), stringOrderType="alphabetAsc", handleInvalid="keep"
    )
    assembler = VectorAssembler(inputCols=[coded.get(f, f) for f in features], outputCol="_raw", handleInvalid="error")
    scaler = StandardScaler(inputCol="_raw", outputCol="_scaled", withMean=True, withStd=True)
    regression = LinearRegression(
        featuresCol="_scaled", labelCol=TARGET, solver="normal", regParam=0.0, fitIntercept=True, standardization=False
    )
    return Pipeline(stages=[indexer, assembler, scaler, regression])


def cross_validate_fold_encoded(md: ModellingData, parallelism: int = fx.FOLDS) -> tuple[float, float, int]:
    """(mean fold R2, hold-out R2 of the refit on all training rows, training rows).

    The encoder and scaler are refitted in every fold, so a held-out fold is coded
    only by what the other folds contain. Folds are the seeded hash folds of the
    training rows, passed to the cross-validator as a column, so the result does
    not depend on partitioning. The folds are fitted concurrently.
    """
    text = md.table.select("call_id", *fx.CATEGORICAL)
    rows = md.frame.drop(*fx.CATEGORICAL).join(text, "call_id")
    # every fold filters the same joined rows, so they are joined once and kept
    train = rows.join(md.folds, "call_id").persist(StorageLevel.MEMORY_AND_DISK)
    test = rows.join(md.split.where(F.col("split") == "test"), "call_id")
    evaluator = RegressionEvaluator(labelCol=TARGET, predictionCol="prediction", metricName="r2")
    validator = CrossValidator(
        estimator=fold_encoded_linear_estimator(),
        estimatorParamMaps=ParamGridBuilder().build(),
        evaluator=evaluator,
        numFolds=fx.FOLDS,
        foldCol="fold",
        parallelism=parallelism,
    )
    model = validator.fit(train)
    holdout = evaluator.evaluate(model.bestModel.transform(test))
    rows_fitted = train.count()
    train.unpersist()
    return float(model.avgMetrics[0]), float(holdout), rows_fitted


def cross_validate_fold_encoded_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold R2 of least squares with encoders fitted inside each fold, and its hold-out R2."""
    mean_r2, holdout_r2, rows = cross_validate_fold_encoded(modelling_data(spark, data_dir))
    return spark.createDataFrame(
        [(fx.FOLDS, rows, mean_r2, holdout_r2)], "folds int, rows bigint, mean_cv_r2 double, holdout_r2 double"
    )
