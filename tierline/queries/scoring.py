"""Reports over scoring requests, saved prediction snapshots and cleaned measurements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.operators import calibrate, classify, profile, vectors
from tierline.operators.refine import clean_measurements
from tierline.plans.layers import lakehouse_for_input
from tierline.queries.layers import SILVER_RULE
from tierline.sources.schemas import LABEL, MEASUREMENTS, SCORING_FEATURES
from tierline.sources.sinks import write_overwrite
from tierline.sources.tables import read_input

DEFAULT_CLASSES = ["setosa", "versicolor", "virginica"]


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "scored_rows")


def prediction_class_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per run and predicted class with their share of the run."""
    return profile.class_shares(_scored(spark, data_dir), "run_id", "predicted_class").select(
        "run_id", "predicted_class", "row_count", "run_rows", "share_percent")


PREDICTION_CLASS_SHARES_SQL = """
SELECT run_id, predicted_class, count(*) AS row_count, any_value(run_rows) AS run_rows,
       100.0 * count(*) / any_value(run_rows) AS share_percent
FROM (SELECT *, count(*) OVER (PARTITION BY run_id) AS run_rows FROM scored_rows)
WHERE predicted_class IS NOT NULL GROUP BY run_id, predicted_class
"""


def describe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, std, min, quartiles and max of each scoring feature."""
    return profile.describe_numeric(read_input(spark, data_dir, "score_requests"), SCORING_FEATURES)


def _describe_sql(col: str) -> str:
    v = f"CASE WHEN NOT isnan({col}) THEN {col} END"
    return (f"SELECT '{col}' AS feature, count({v}) AS count, avg({v}) AS mean, "
            f"CASE WHEN count({v}) >= 2 THEN stddev_samp({v}) END AS std, min({v}) AS min, "
            f"quantile_cont({v}, 0.25) AS q25, quantile_cont({v}, 0.5) AS q50, quantile_cont({v}, 0.75) AS q75, "
            f"max({v}) AS max FROM score_requests")


DESCRIBE_FEATURES_SQL = "\nUNION ALL\n".join(_describe_sql(c) for c in SCORING_FEATURES)


def _long_sql(table: str, keys: str, finite: bool = False) -> str:
    parts = []
    for c in SCORING_FEATURES:
        cond = f"{c} IS NOT NULL AND NOT isnan({c})" + (f" AND NOT isinf({c})" if finite else "")
        parts.append(f"SELECT {keys}'{c}' AS feature, {c} AS value FROM {table} WHERE {cond}")
    return " UNION ALL ".join(parts)


def box_stats_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers per predicted class and feature over all saved runs."""
    return profile.box_stats(_scored(spark, data_dir), "predicted_class", SCORING_FEATURES)


BOX_STATS_BY_CLASS_SQL = f"""
WITH l AS ({_long_sql("(SELECT * FROM scored_rows WHERE predicted_class IS NOT NULL)", "predicted_class, ")}),
q AS (SELECT predicted_class, feature, count(*) AS n, quantile_cont(value, 0.25) AS q1,
             quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3 FROM l GROUP BY ALL),
f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.predicted_class, f.feature, n, q1, median, q3, iqr,
  min(CASE WHEN value >= lo AND value <= hi THEN value END) AS lower_whisker,
  max(CASE WHEN value >= lo AND value <= hi THEN value END) AS upper_whisker,
  count(*) FILTER (WHERE value < lo OR value > hi) AS outliers
FROM f JOIN l USING (predicted_class, feature)
GROUP BY f.predicted_class, f.feature, n, q1, median, q3, iqr
"""


def feature_histogram(spark: SparkSession, data_dir: str, bins: int = 15) -> DataFrame:
    """15 equal-width bins over one range shared by the four scored features."""
    return profile.histogram(_scored(spark, data_dir), SCORING_FEATURES, bins)


FEATURE_HISTOGRAM_SQL = f"""
WITH l AS ({_long_sql("scored_rows", "", finite=True)}),
b AS (SELECT CASE WHEN max(value) = min(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
             CASE WHEN max(value) = min(value) THEN max(value) + 0.5 ELSE max(value) END AS hi FROM l),
g AS (SELECT feature, bin FROM (VALUES {", ".join(f"('{c}')" for c in SCORING_FEATURES)}) f(feature),
      range(1, 16) r(bin)),
c AS (SELECT feature, CAST(least(floor((value - lo) / ((hi - lo) / 15)) + 1, 15) AS INTEGER) AS bin,
             count(*) AS count FROM l, b GROUP BY ALL)
SELECT g.feature, CAST(g.bin AS INTEGER) AS bin, lo + (g.bin - 1) * ((hi - lo) / 15) AS bin_start,
       lo + (g.bin - 1) * ((hi - lo) / 15) + ((hi - lo) / 15) AS bin_end, coalesce(c.count, 0) AS count
FROM g CROSS JOIN b LEFT JOIN c ON g.feature = c.feature AND g.bin = c.bin
"""


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of scoring features on pairwise-complete rows."""
    return profile.correlation_matrix(read_input(spark, data_dir, "score_requests"), SCORING_FEATURES)


def _corr_sql(a: str, b: str) -> str:
    both = f"{a} IS NOT NULL AND NOT isnan({a}) AND {b} IS NOT NULL AND NOT isnan({b})"
    xa, xb = f"CASE WHEN {both} THEN {a} END", f"CASE WHEN {both} THEN {b} END"
    value = "1.0" if a == b else f"covar_samp({xa}, {xb}) / (stddev_samp({xa}) * stddev_samp({xb}))"
    return (f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, count(*) FILTER (WHERE {both}) AS n, "
            f"CASE WHEN count(*) FILTER (WHERE {both}) >= 2 AND stddev_samp({xa}) > 0 AND stddev_samp({xb}) > 0 "
            f"THEN {value} END AS correlation FROM score_requests")


FEATURE_CORRELATIONS_SQL = "\nUNION ALL\n".join(_corr_sql(a, b) for a in SCORING_FEATURES for b in SCORING_FEATURES)


def predicted_class_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each scored feature per predicted class over all saved runs."""
    return profile.class_means(_scored(spark, data_dir), "predicted_class", SCORING_FEATURES)


PREDICTED_CLASS_MEANS_SQL = "SELECT predicted_class, count(*) AS row_count, " + ", ".join(
    f"avg(CASE WHEN NOT isnan({c}) THEN {c} END) AS mean_{c}" for c in SCORING_FEATURES
) + " FROM scored_rows WHERE predicted_class IS NOT NULL GROUP BY predicted_class"


def class_points(spark: SparkSession, data_dir: str, classes: list[str] | None = None) -> DataFrame:
    """Petal length against petal width per predicted class, one point per saved row."""
    return profile.class_points(_scored(spark, data_dir), "predicted_class", "petal_length_cm", "petal_width_cm",
                                classes or DEFAULT_CLASSES, keep=["run_id", "sample_id"])


CLASS_POINTS_SQL = """
SELECT run_id, sample_id, predicted_class, petal_length_cm AS x, petal_width_cm AS y FROM scored_rows
WHERE predicted_class IN ('setosa', 'versicolor', 'virginica')
"""


def preview_predictions(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """First rows (by sample_id) of the newest scoring run."""
    scored = _scored(spark, data_dir)
    newest = scored.agg(F.max(F.struct("inference_timestamp", "run_id")).alias("__m")).select("__m.run_id")
    # One row, so the semi-join broadcasts a single key.
    latest = scored.join(F.broadcast(newest), "run_id", "left_semi")
    return profile.preview(latest, n, [F.col("sample_id").asc()]).select(*scored.columns)


PREVIEW_PREDICTIONS_SQL = """
SELECT * FROM scored_rows WHERE run_id = (
  SELECT run_id FROM scored_rows ORDER BY inference_timestamp DESC, run_id DESC LIMIT 1)
ORDER BY sample_id LIMIT 10
"""


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles with exact n, min and max per label and measurement of silver."""
    silver = clean_measurements(read_input(spark, data_dir, "specimens"))
    return profile.approx_group_quantiles(silver, LABEL, MEASUREMENTS, [0.25, 0.5, 0.75],
                                          ["q25", "q50", "q75"]).select(
        LABEL, "feature", "n", "min", "q25", "q50", "q75", "max")


def prediction_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per saved scoring run: model, time, counts and mean confidence."""
    scored = _scored(spark, data_dir)
    return scored.groupBy("run_id").agg(
        F.first("model_name").alias("model_name"), F.first("model_version").alias("model_version"),
        F.first("inference_timestamp").alias("inference_timestamp"), F.count(F.lit(1)).alias("row_count"),
        F.count("predicted_class").alias("predicted_rows"),
        F.count_distinct("predicted_class").alias("class_count"), F.avg("confidence").alias("mean_confidence"))


PREDICTION_RUN_SUMMARY_SQL = """
SELECT run_id, any_value(model_name) AS model_name, any_value(model_version) AS model_version,
  any_value(inference_timestamp) AS inference_timestamp, count(*) AS row_count,
  count(predicted_class) AS predicted_rows, count(DISTINCT predicted_class) AS class_count,
  avg(confidence) AS mean_confidence
FROM scored_rows GROUP BY run_id
"""


def dot_product_alerts(spark: SparkSession, data_dir: str, threshold: float = 10.0) -> DataFrame:
    """Inner product of each vector pair, flagged when strictly above ``threshold``."""
    return vectors.dot_product_alerts(read_input(spark, data_dir, "vector_pairs"), "v1", "v2", threshold).select("pair_id", "dot",
                                                                                              "alert")


DOT_PRODUCT_ALERTS_SQL = """
WITH d AS (SELECT pair_id,
  CASE WHEN v1 IS NULL OR v2 IS NULL OR len(v1) <> len(v2) THEN NULL
       WHEN len(v1) = 0 THEN 0.0
       WHEN list_bool_or(list_transform(range(1, len(v1) + 1), lambda i: v1[i] IS NULL OR v2[i] IS NULL)) THEN NULL
       ELSE list_sum(list_transform(range(1, len(v1) + 1), lambda i: v1[i] * v2[i])) END AS dot
  FROM vector_pairs)
SELECT pair_id, dot, coalesce(dot IS NOT NULL AND NOT isnan(dot) AND dot > 10.0, false) AS alert FROM d
"""


def scoring_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each model version classified requests whose species reviewers confirmed later."""
    return classify.reviewed_accuracy(_scored(spark, data_dir), read_input(spark, data_dir, "request_labels"), ["model_name", "model_version"])


SCORING_ACCURACY_SQL = """
WITH truth AS (SELECT sample_id, species FROM (
  SELECT *, row_number() OVER (PARTITION BY sample_id ORDER BY labelled_at DESC, species DESC NULLS LAST) AS rn FROM request_labels) WHERE rn = 1),
s AS (SELECT model_name, model_version, predicted_class AS p, CASE WHEN predicted_class IS NOT NULL THEN species END AS t
      FROM scored_rows LEFT JOIN truth USING (sample_id)),
c AS (SELECT DISTINCT model_name, model_version, t AS class_name FROM s WHERE t IS NOT NULL),
m AS (SELECT c.*, count(*) FILTER (WHERE t = class_name) AS support, count(*) FILTER (WHERE t = class_name AND p = class_name) AS tp,
             count(*) FILTER (WHERE p = class_name AND t IS NOT NULL) AS predicted
      FROM c JOIN s ON s.model_name = c.model_name AND s.model_version = c.model_version GROUP BY ALL),
w AS (SELECT model_name, model_version, sum(tp) / sum(support) AS accuracy,
             sum(CASE WHEN predicted > 0 THEN tp / predicted ELSE 0 END * support) / sum(support) AS precision,
             sum(2 * tp / (support + predicted) * support) / sum(support) AS f1_score FROM m GROUP BY ALL),
n AS (SELECT model_name, model_version, count(*) AS row_count, count(t) AS evaluated_rows FROM s GROUP BY ALL)
SELECT model_name, model_version, row_count, evaluated_rows, accuracy, precision, accuracy AS recall, f1_score
FROM n LEFT JOIN w USING (model_name, model_version)
"""


def scoring_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, class distribution and feature statistics of every scoring run, stored under the run's id."""
    report = profile.run_report(_scored(spark, data_dir), "run_id", "predicted_class", SCORING_FEATURES)
    path = lakehouse_for_input(spark, data_dir).report("scoring_runs")
    stored = write_overwrite(report.repartition("run_id"), path, ["run_id"], keep_schema=True)
    return stored.select(*report.columns)


def _run_features_sql(col: str) -> str:
    v = f"CASE WHEN NOT isnan({col}) THEN {col} END"
    values = {"count": f"count({v})", "mean": f"avg({v})", "std": f"CASE WHEN count({v}) >= 2 THEN stddev_samp({v}) END", "min": f"min({v})",
              "25%": f"quantile_cont({v}, 0.25)", "50%": f"quantile_cont({v}, 0.5)", "75%": f"quantile_cont({v}, 0.75)", "max": f"max({v})"}
    return " UNION ALL ".join(f"SELECT run_id, 'feature', '{col}', '{name}', CAST({value} AS DOUBLE) FROM scored_rows GROUP BY run_id"
                              for name, value in values.items())


SCORING_RUN_REPORT_SQL = f"""
SELECT run_id, 'run' AS section, CAST(NULL AS VARCHAR) AS subject, 'row_count' AS statistic, CAST(count(*) AS DOUBLE) AS value
FROM scored_rows GROUP BY run_id
UNION ALL SELECT run_id, 'class', predicted_class, 'count', CAST(row_count AS DOUBLE) FROM ({PREDICTION_CLASS_SHARES_SQL})
UNION ALL SELECT run_id, 'class', predicted_class, 'percent', share_percent FROM ({PREDICTION_CLASS_SHARES_SQL})
UNION ALL {" UNION ALL ".join(_run_features_sql(c) for c in SCORING_FEATURES)}
"""


def model_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class shares and feature means of the newest scoring run against the cleaned training rows."""
    silver, scored = clean_measurements(read_input(spark, data_dir, "specimens")), _scored(spark, data_dir)
    newest = scored.agg(F.max(F.struct("inference_timestamp", "run_id"))["run_id"].alias("run_id")).first()["run_id"]
    scored = scored.filter(F.col("run_id") == F.lit(newest))
    shares = profile.label_shares({"training_value": (silver, LABEL), "scoring_value": (scored, "predicted_class")})
    means = zip(MEASUREMENTS, profile.finite_means(silver, MEASUREMENTS), profile.finite_means(scored, SCORING_FEATURES))
    means = spark.createDataFrame(list(means), "subject string, training_value double, scoring_value double")
    both = shares.withColumn("measure", F.lit("class_share")).unionByName(means.withColumn("measure", F.lit("feature_mean")))
    return both.select(F.lit(newest).cast("string").alias("run_id"), "measure", "subject", "training_value", "scoring_value",
                       (F.col("scoring_value") - F.col("training_value")).alias("difference"))


def _finite_sql(col: str) -> str:
    return f"avg(CASE WHEN isfinite({col}) THEN {col} END)"


MODEL_DRIFT_REPORT_SQL = f"""
WITH newest AS (SELECT run_id FROM scored_rows ORDER BY inference_timestamp DESC, run_id DESC LIMIT 1),
s AS (SELECT * FROM scored_rows WHERE run_id = (SELECT run_id FROM newest)),
t AS (SELECT * FROM specimens WHERE {SILVER_RULE}),
labels AS (SELECT species AS subject FROM t UNION SELECT predicted_class FROM s WHERE predicted_class IS NOT NULL),
v AS (SELECT 'class_share' AS measure, subject,
        (SELECT count(*) FILTER (WHERE species = subject) / nullif(count(*), 0) FROM t) AS training_value,
        (SELECT count(*) FILTER (WHERE predicted_class = subject) / nullif(count(predicted_class), 0) FROM s) AS scoring_value FROM labels
      {"".join(f"UNION ALL SELECT 'feature_mean', '{m}', (SELECT {_finite_sql(m)} FROM t), (SELECT {_finite_sql(m + '_cm')} FROM s) " for m in MEASUREMENTS)})
SELECT (SELECT run_id FROM newest) AS run_id, *, scoring_value - training_value AS difference FROM v
"""


def calibrated_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """All scored rows with how often their model version is right at the confidence it states.

    The calibration of each version is stored, so that later scoring runs can use it.
    """
    scored, model = read_input(spark, data_dir, "scored_rows"), ["model_name", "model_version"]
    steps = calibrate.calibration_steps(scored, read_input(spark, data_dir, "request_labels"), model, "species")
    steps = write_overwrite(steps, lakehouse_for_input(spark, data_dir).table("confidence_calibration"))
    return calibrate.calibrated(scored, steps, model).select(
        "run_id", "sample_id", *model, "predicted_class", "confidence", "calibrated_confidence")
