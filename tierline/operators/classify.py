"""Classification: stratified split, evaluation metrics and the random forest.

The split is exact (class quotas by the largest-remainder rule) and reproducible
whatever the partitioning: rows are ordered inside each class by a seeded 64-bit
hash of their key. To find each class's cut-off without ranking a whole class in
one task, the hash range is cut into buckets, bucket counts are accumulated per
class, and only the one bucket per class that straddles the cut-off is ranked.
"""

from __future__ import annotations

import math
import random
from fractions import Fraction

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import Bucketizer, IndexToString, QuantileDiscretizer, SQLTransformer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierline.functions import all_of, is_present
from tierline.operators.ranking import with_position
from tierline.session import materialize
from tierline.sources.schemas import LABEL

ROWS_PER_BUCKET = 50_000
ROWS_PER_FOREST_TASK = 300_000  # a row takes about a kilobyte while 100 trees are fitted
ROWS_DRAWN_SINGLY = 1_000_000
FOREST_BINS = 32  # a tree compares a feature with at most 31 thresholds


def class_quotas(counts: DataFrame, label: str, test_share: float) -> DataFrame:
    """``__q`` test rows per class: floor(T * n_c / n), the rest one each to the largest remainders.

    counts: ``label`` and ``count``, one row per class. T = ceil(test_share * n) in exact
    arithmetic; ties go to the class that sorts first, NULL last.
    """
    share = Fraction(str(test_share))
    whole = "decimal(38,0)"
    n = F.sum("count").over(Window.partitionBy()).cast(whole)
    sized = counts.withColumn("__n", n)
    total = F.expr(f"(__n * {share.numerator} + {share.denominator - 1}) div {share.denominator}")
    sized = sized.withColumn("__t", total.cast("decimal(18,0)") * F.col("count").cast("decimal(18,0)"))
    sized = sized.withColumns({"__floor": F.expr("__t div __n"), "__rest": F.expr("__t % __n"), "__total": total})
    left = F.col("__total") - F.sum("__floor").over(Window.partitionBy())
    rank = F.row_number().over(Window.partitionBy().orderBy(F.desc("__rest"), F.col(label).asc_nulls_last()))
    return sized.select(label, (F.col("__floor") + (rank <= left).cast("long")).cast("long").alias("__q"))


def seeded_hash(seed: int, keys: list[str]) -> Column:
    """A 64-bit hash of the key columns, fixed by ``seed``, independent of partitioning."""
    return F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])


def stratified_split(df: DataFrame, label: str, keys: list[str], test_share: float = 0.2, seed: int = 42,
                     split_col: str = "split") -> DataFrame:
    """Add ``split`` ('train' or 'test') so that each class gets its quota of test rows.

    ``keys`` must identify a row. Rows without a label are training rows.
    """
    # The input is read three times (class counts, bucket counts, assignment); it is
    # written once to the checkpoint folder so upstream work such as deduplication runs once.
    df = materialize(df, "split-input")
    counts = materialize(df.groupBy(label).count(), "class-counts")
    largest = counts.agg(F.max("count")).first()[0] or 1
    bits = max(1, math.ceil(math.log2(max(2, largest / ROWS_PER_BUCKET))))
    h = seeded_hash(seed, keys)
    tagged = df.withColumns({"__h": h, "__b": F.shiftright(h, 64 - bits)})
    quotas = class_quotas(counts, label, test_share)
    hist = tagged.groupBy(label, "__b").agg(F.count(F.lit(1)).alias("__cnt"))
    hist = hist.withColumn("__cum", F.sum("__cnt").over(Window.partitionBy(label).orderBy("__b")))
    cut = (hist.join(quotas, label)
           .filter((F.col("__q") > 0) & (F.col("__cum") >= F.col("__q")))
           .groupBy(label).agg(F.min(F.struct("__b", (F.col("__cum") - F.col("__cnt")).alias("before"),
                                              "__q")).alias("__cut"))
           .select(label, F.col("__cut.__b").alias("__cut_b"),
                   (F.col("__cut.__q") - F.col("__cut.before")).alias("__need")))
    # Once written, the cuts are known to be small and go to every task; otherwise the join would gather each class in one task.
    cut = materialize(cut, "class-cuts")
    joined = tagged.join(cut, label, "left")
    at_cut = F.col("__b") == F.col("__cut_b")
    edge = joined.filter(at_cut)
    rank = F.row_number().over(Window.partitionBy(label).orderBy("__h", *keys))
    edge = edge.withColumn(split_col, F.when(rank <= F.col("__need"), "test").otherwise("train"))
    rest = joined.filter(~F.coalesce(at_cut, F.lit(False))).withColumn(
        split_col, F.when(F.col("__b") < F.col("__cut_b"), "test").otherwise("train"))
    out = rest.unionByName(edge)
    return out.drop("__h", "__b", "__cut_b", "__need")


def split_accuracy(df: DataFrame, label: str, pred: str, split_col: str = "split") -> DataFrame:
    """Rows, correct predictions and accuracy per split (labels compared exactly)."""
    correct = F.coalesce(F.col(label) == F.col(pred), F.lit(False))
    return df.groupBy(split_col).agg(F.count(F.lit(1)).alias("rows"), F.count_if(correct).alias("correct")).withColumn(
        "accuracy", F.col("correct") / F.col("rows"))


def per_class_metrics(df: DataFrame, label: str, pred: str) -> DataFrame:
    """Per class over the union of true and predicted values: tp, support, predicted,
    precision, recall and F1 (every 0/0 is 0).

    Only the confusion table (classes x classes rows) is shuffled after the
    map-side partial aggregation.
    """
    confusion = df.groupBy(label, pred).agg(F.count(F.lit(1)).alias("__n"))
    truth = confusion.groupBy(F.col(label).alias("class_name")).agg(
        F.sum("__n").alias("support"), F.sum(F.when(F.col(label) == F.col(pred), F.col("__n"))).alias("tp"))
    predicted = confusion.groupBy(F.col(pred).alias("class_name")).agg(F.sum("__n").alias("predicted"))
    m = truth.join(predicted, truth["class_name"].eqNullSafe(predicted["class_name"]), "full_outer").select(
        F.coalesce(truth["class_name"], predicted["class_name"]).alias("class_name"),
        F.coalesce("support", F.lit(0)).cast("long").alias("support"),
        F.coalesce("tp", F.lit(0)).cast("long").alias("tp"),
        F.coalesce("predicted", F.lit(0)).cast("long").alias("predicted"))
    p = F.when(F.col("predicted") > 0, F.col("tp") / F.col("predicted")).otherwise(F.lit(0.0))
    r = F.when(F.col("support") > 0, F.col("tp") / F.col("support")).otherwise(F.lit(0.0))
    m = m.withColumns({"precision": p, "recall": r})
    f1 = F.when(F.col("precision") + F.col("recall") > 0,
                2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))).otherwise(0.0)
    return m.withColumn("f1_score", f1)


def weighted_metrics(df: DataFrame, label: str, pred: str) -> DataFrame:
    """One row: rows, accuracy and support-weighted precision, recall and F1."""
    m = per_class_metrics(df, label, pred)
    total = F.sum("support")
    return m.agg(
        total.cast("long").alias("rows"),
        (F.sum("tp") / total).alias("accuracy"),
        (F.sum(F.col("precision") * F.col("support")) / total).alias("precision"),
        (F.sum(F.col("recall") * F.col("support")) / total).alias("recall"),
        (F.sum(F.col("f1_score") * F.col("support")) / total).alias("f1_score"))


def classification_report(df: DataFrame, label: str, pred: str) -> DataFrame:
    """Per-class rows, then 'accuracy', 'macro avg' and 'weighted avg' rows."""
    m = per_class_metrics(df, label, pred)
    return m.select("class_name", "precision", "recall", "f1_score", "support").unionByName(_summary_rows(m))


def class_report(df: DataFrame, label: str, pred: str, classes: list[str]) -> DataFrame:
    """The classification report with a scope, so that labels cannot be taken for summaries, and a row for each known class."""
    m = materialize(per_class_metrics(df, label, pred), "class-metrics")
    known = df.sparkSession.createDataFrame([(c,) for c in classes], "class_name string")
    rows = known.join(m, "class_name", "left").select(
        F.lit("class").alias("scope"), "class_name", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("precision", "recall", "f1_score", "support")])
    return rows.unionByName(_summary_rows(m).withColumn("scope", F.lit("summary")))


def _summary_rows(m: DataFrame) -> DataFrame:
    total = F.sum("support")
    summary = m.agg(
        (F.sum("tp") / total).alias("accuracy"), total.cast("long").alias("rows"),
        F.avg("precision").alias("macro_p"), F.avg("recall").alias("macro_r"), F.avg("f1_score").alias("macro_f"),
        (F.sum(F.col("precision") * F.col("support")) / total).alias("w_p"),
        (F.sum(F.col("recall") * F.col("support")) / total).alias("w_r"),
        (F.sum(F.col("f1_score") * F.col("support")) / total).alias("w_f"))
    def row(name: str, p: Column, r: Column, f: Column) -> Column:
        return F.struct(F.lit(name).alias("class_name"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f.alias("f1_score"), F.col("rows").alias("support"))

    rows = F.array(row("accuracy", F.lit(None), F.lit(None), F.col("accuracy")),
                   row("macro avg", F.col("macro_p"), F.col("macro_r"), F.col("macro_f")),
                   row("weighted avg", F.col("w_p"), F.col("w_r"), F.col("w_f")))
    return summary.select(F.inline(rows))


# The classifier: 100 trees, depth 10, leaves of at least one row,
# Gini impurity, bootstrap rows, square root of the feature count per split, seed 42.
FOREST_PARAMS = {"numTrees": 100, "maxDepth": 10, "minInstancesPerNode": 1, "impurity": "gini",
                 "featureSubsetStrategy": "sqrt", "bootstrap": True, "subsamplingRate": 1.0, "seed": 42}
# Execution settings only (no effect on the trees): node ids are cached between levels and
# more nodes are split per pass over the data, so deep trees need fewer passes.
FOREST_EXECUTION = {"maxMemoryInMB": 1024, "cacheNodeIds": True}


def spread_for_forest(df: DataFrame) -> DataFrame:
    """Deal rows out evenly, to all cores and in parts of bounded size. Training rows are small, so a few files hold them all,
    but fitting and applying a forest takes much more time and memory for each row than its bytes suggest."""
    rows = df.count()
    return df.repartition(max(1, -(-rows // ROWS_PER_FOREST_TASK), min(df.sparkSession.sparkContext.defaultParallelism, rows // 10_000)))


def complete_features(features: list[str]) -> Column:
    return all_of([F.coalesce(is_present(c), F.lit(False)) for c in features])


def clamp_stage(features: list[str]) -> SQLTransformer:
    """Map +-infinity to the largest finite doubles.

    MLlib vectors reject infinities; a tree only compares a value with finite
    thresholds, so the largest finite double behaves exactly like +infinity.
    """
    cols = ", ".join(f"least(greatest({c}, -{_MAX_DOUBLE}), {_MAX_DOUBLE}) AS __clamped_{c}" for c in features)
    return SQLTransformer(statement=f"SELECT *, {cols} FROM __THIS__")


_MAX_DOUBLE = "1.7976931348623157E308D"


def weighted_parcels(df: DataFrame, cols: list[str], parcel_rows: int) -> DataFrame:
    """Rows that are equal in ``cols``, put together in parcels of at most ``parcel_rows``; ``__weight`` is a parcel's number of rows.

    The parcels of equal rows share them evenly, so weights need not be whole numbers.
    """
    equal = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__rows")).withColumn("__parcels", F.ceil(F.col("__rows") / parcel_rows).cast("int"))
    return equal.select(*cols, (F.col("__rows") / F.col("__parcels")).alias("__weight"), F.explode(F.sequence(F.lit(1), "__parcels")).alias("__parcel")).drop("__parcel")


def train_forest(train: DataFrame, features: list[str], label: str, classes: list[str],
                 params: dict | None = None) -> PipelineModel:
    """Fit the forest and return a scoring model that carries its feature order and class names.

    The returned model maps ``features`` to ``probability``, ``prediction`` and
    ``predicted_class``; ``classes`` (sorted) defines the class indices.

    A tree only sees in which of a feature's bins a value lies. Beyond ``ROWS_DRAWN_SINGLY`` rows, the bins are therefore
    computed first, and rows of the same bins and class go into each tree's bootstrap in parcels, weighted by their number.
    Every row counts, while the work of fitting hardly grows with the input.
    """
    indexer = StringIndexerModel.from_labels(classes, inputCol=label, outputCol="__label_index",
                                             handleInvalid="error")
    clamped = [f"__clamped_{c}" for c in features]
    forest = RandomForestClassifier(featuresCol="features", labelCol="__label_index", maxBins=FOREST_BINS,
                                    **{**FOREST_PARAMS, **FOREST_EXECUTION, **(params or {})})
    decode = IndexToString(inputCol="prediction", outputCol="predicted_class", labels=classes)
    labelled, rows = indexer.transform(train), train.count()
    if rows <= ROWS_DRAWN_SINGLY:
        assembler = VectorAssembler(inputCols=clamped, outputCol="features", handleInvalid="keep")
        fitted = Pipeline(stages=[clamp_stage(features), assembler, forest]).fit(spread_for_forest(labelled))
        return PipelineModel(stages=[*fitted.stages, decode])
    binned = [f"__binned_{c}" for c in features]
    discretizer = QuantileDiscretizer(inputCols=clamped, outputCols=binned, numBuckets=FOREST_BINS, handleInvalid="keep")
    binning = Pipeline(stages=[clamp_stage(features), discretizer]).fit(labelled)
    parcels = materialize(weighted_parcels(binning.transform(labelled), [*binned, "__label_index"], -(-rows // ROWS_DRAWN_SINGLY)), "forest-parcels")
    assembler = VectorAssembler(inputCols=binned, outputCol="features", handleInvalid="keep")
    fitted = Pipeline(stages=[assembler, forest.setWeightCol("__weight")]).fit(spread_for_forest(parcels))
    return PipelineModel(stages=[*binning.stages, *fitted.stages, decode])


def apply_forest(model: PipelineModel, df: DataFrame) -> DataFrame:
    """``model.transform`` for many rows. Walking through all trees is what takes time, so a forest that was
    fitted on bins scores each combination of bins once, for all rows that have it."""
    binning = next((i for i, stage in enumerate(model.stages) if isinstance(stage, Bucketizer)), None)
    if binning is None:
        return model.transform(spread_for_forest(df))
    binned = model.stages[binning].getOutputCols()
    prepared = PipelineModel(stages=model.stages[:binning + 1]).transform(df)
    combinations = prepared.select(*binned).distinct().repartition(4 * df.sparkSession.sparkContext.defaultParallelism)
    return prepared.join(PipelineModel(stages=model.stages[binning + 1:]).transform(combinations), binned)


def predict(model: PipelineModel, df: DataFrame, features: list[str]) -> DataFrame:
    """Add predicted_class and confidence (the largest class probability).

    Rows with a NULL or NaN feature get NULL for both; they are scored on zeros
    and masked, so no row is dropped.
    """
    ok = complete_features(features)
    original = {c: f"__orig_{c}" for c in features}
    staged = df.withColumn("__complete", ok).withColumnsRenamed(original)
    staged = staged.withColumns({c: F.when(F.col("__complete"), F.col(o)).otherwise(F.lit(0.0))
                                 for c, o in original.items()})
    scored = apply_forest(model, staged)
    out = scored.withColumns({
        "predicted_class": F.when(F.col("__complete"), F.col("predicted_class")),
        "confidence": F.when(F.col("__complete"), F.array_max(vector_to_array(F.col("probability")))),
    })
    out = out.drop(*features, *[f"__{step}_{c}" for c in features for step in ("clamped", "binned")])
    out = out.withColumnsRenamed({o: c for c, o in original.items()})
    return out.drop("__complete", "features", "rawPrediction", "probability", "prediction")


def feature_importance(model: PipelineModel, features: list[str]) -> list[tuple[str, float]]:
    """Mean decrease in Gini impurity per feature, normalised to sum to 1."""
    forest = next(s for s in model.stages if hasattr(s, "featureImportances"))
    values = forest.featureImportances.toArray()
    return [(f, float(v)) for f, v in zip(features, values)]


def permutation_importance(model: PipelineModel, rows: DataFrame, features: list[str], label: str, keys: list[str], seed: int = 42) -> DataFrame:
    """The accuracy a model loses when one feature's values are shuffled among all rows.

    Rows are put in a random order once; a feature is shuffled by giving every row the value that stands a random distance
    further on. So no shuffle needs all rows in one place, and the same seed gives the same result.
    """
    placed = materialize(with_position(rows.select(*keys, *features, label), [], [seeded_hash(seed, keys), *map(F.col, keys)], name="place"), "shuffled-rows")
    n = placed.count()
    steps = random.Random(seed)
    variants = placed.withColumn("shuffled", F.lit(None).cast("string"))
    for feature in features:
        distance = steps.randrange(1, max(2, n))
        others = placed.select(F.pmod(F.col("place") + distance, F.lit(max(1, n))).alias("place"), F.col(feature).alias("other"))
        # The columns are small as files but not in memory, so they are not to be broadcast.
        mixed = placed.join(others.hint("merge"), "place").withColumn(feature, F.col("other")).drop("other")
        variants = variants.unionByName(mixed.withColumn("shuffled", F.lit(feature)))
    right = apply_forest(model, variants).groupBy("shuffled").agg(F.avg((F.col("predicted_class") == F.col(label)).cast("double")).alias("share"))
    right = materialize(right, "shuffled-accuracy")  # one row per feature and one for none
    whole = right.filter("shuffled IS NULL").select(F.col("share").alias("accuracy"))
    return right.filter("shuffled IS NOT NULL").join(F.broadcast(whole)).select(
        F.col("shuffled").alias("feature"), "accuracy", F.col("share").alias("shuffled_accuracy"), (F.col("accuracy") - F.col("share")).alias("importance"))


def latest_reviews(reviews: DataFrame, label: str = LABEL) -> DataFrame:
    """Each sample's ``truth`` and ``labelled_at`` by its latest review; a NULL there takes an earlier one back."""
    latest = reviews.groupBy("sample_id").agg(F.max(F.struct("labelled_at", label)).alias("r"))
    return latest.select("sample_id", F.col(f"r.{label}").alias("truth"), "r.labelled_at")


def reviewed_accuracy(scored: DataFrame, reviews: DataFrame, model: list[str]) -> DataFrame:
    """Per model: all scored rows, those that can be judged, and accuracy and weighted metrics over them.

    Everything after the join works on one row per model and pair of classes.
    """
    truth = latest_reviews(reviews).select("sample_id", F.col("truth").alias("__true"))
    pairs = scored.join(truth, "sample_id", "left").groupBy(*model, "__true", "predicted_class").agg(F.count(F.lit(1)).alias("n"))
    judged = F.col("__true").isNotNull() & F.col("predicted_class").isNotNull()

    def part(name: str, rows: Column, support: Column, hits: Column, predicted: Column) -> Column:
        return F.struct(F.when(judged, F.col(name)).alias("class_name"), rows.alias("rows"), F.when(judged, support).alias("support"),
                        F.when(judged, hits).alias("tp"), F.when(judged, predicted).alias("predicted"))

    none, n = F.lit(0).cast("long"), F.col("n")
    hits = F.when(F.col("__true") == F.col("predicted_class"), n).otherwise(none)
    classes = pairs.select(*model, F.inline(F.array(part("__true", n, n, hits, none), part("predicted_class", none, none, none, n))))
    classes = classes.groupBy(*model, "class_name").agg(*[F.sum(c).alias(c) for c in ("rows", "support", "tp", "predicted")])
    p, r = (F.coalesce(F.try_divide("tp", c), F.lit(0.0)) for c in ("predicted", "support"))
    classes = classes.withColumns({"p": p, "r": r}).withColumn("f", F.coalesce(F.try_divide(2 * F.col("p") * F.col("r"), F.col("p") + F.col("r")), F.lit(0.0)))
    total = F.sum("support")
    return classes.groupBy(*model).agg(
        F.sum("rows").alias("row_count"), F.coalesce(total, none).alias("evaluated_rows"), F.try_divide(F.sum("tp"), total).alias("accuracy"),
        *[F.try_divide(F.sum(F.col(c) * F.col("support")), total).alias(name) for c, name in (("p", "precision"), ("r", "recall"), ("f", "f1_score"))])
