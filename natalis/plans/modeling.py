"""Training, comparing and applying the low-birth-weight classifiers.

Two feature sets are used:

* the compact birth frame (prenatal visits, iron, insurance, anaemia test and the
  mother's age, schooling, wealth and parity) for the single-model jobs, trained
  on waves before 2024 and scored on 2024;
* the full training table derived from the master table for model selection and
  the risk report.

Only fitted statistics (fill values, scalers, vocabularies) and model parameters
reach the driver; every pass over rows runs on Spark.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Sequence
from dataclasses import asdict
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from natalis.functions.formatting import format_percent
from natalis.functions.labels import low_weight
from natalis.functions.text import blank_to_null, strip_text
from natalis.operators import evaluation as ev
from natalis.operators import models as mdl
from natalis.operators.dedupe import content_dedupe
from natalis.operators.encode import text_encodings
from natalis.operators.neighbors import resample
from natalis.operators.profile import adaptive_fills
from natalis.operators.relational import lookup_join
from natalis.operators.sampling import stratified_folds, stratified_split
from natalis.plans.frames import BIRTH_KEY, WOMAN_KEY, recent_births
from natalis.plans.survey import ID_COLUMNS, leaking_columns, master_table
from natalis.session import ensure_checkpoint_dir, work_root
from natalis.sources.tables import read_table

MODEL_FEATURES = ["m14", "m45", "s413", "q1422a_a", "q1422a_b", "v012", "v106", "v190", "v201"]
SCORE_WAVE = 2024
NON_FEATURES = [*ID_COLUMNS, "anio", "ubigeo", "peso_bebe_nacimiento_gr", "latitud", "longitud",
                "latitude", "longitude"]
LABEL = "bajo_peso"
METRIC_COLUMNS = ["precision", "recall", "specificity", "f1", "auc_roc", "auc_pr", "mcc"]


# ---------------------------------------------------------------- birth frame

def birth_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent births with the nine model features (m14 code 98 as missing)."""
    g = recent_births(spark, data_dir, ("m45", "s413", "q1422a_a", "q1422a_b"))
    g = g.withColumn("m14", F.when(F.col("m14") != 98, F.col("m14")))
    w = (read_table(spark, data_dir, "women", ["caseid", "anio", "v012", "v106", "v190", "v201"])
         .withColumn("caseid", strip_text("caseid")).dropDuplicates(WOMAN_KEY))
    return g.join(w, WOMAN_KEY, "left").select(*BIRTH_KEY, "y", *MODEL_FEATURES)


def fitted_fills(train: DataFrame, features: Sequence[str]) -> dict[str, float]:
    """Adaptive fill values fitted on training rows (one small row per feature)."""
    rows = adaptive_fills(train.select(*features)).collect()
    return {r["column_name"]: float(r["fill_value"]) for r in rows}


def assembled(df: DataFrame, features: Sequence[str], fills: dict[str, float],
              label: str = "y", key: Sequence[str] = BIRTH_KEY) -> DataFrame:
    """Rows with their missing features filled, in one vector, ready to be fitted or scored."""
    filled = df.select(*key, F.col(label).cast("double").alias("label"),
                       *[F.coalesce(F.col(c).cast("double"), F.lit(fills.get(c, 0.0))).alias(c)
                         for c in features])
    return mdl.assemble(filled, features).select(*key, "label", "features")


def before_and_in(frame: DataFrame, wave: int) -> tuple[DataFrame, DataFrame]:
    """Births before a wave to fit on and those of the wave to score; fill values come from the former."""
    train = frame.filter(F.col("anio") < wave)
    fills = fitted_fills(train, MODEL_FEATURES)
    # Learners pass over their input more than once: start them from stored rows.
    return (assembled(train, MODEL_FEATURES, fills).checkpoint(),
            assembled(frame.filter(F.col("anio") == wave), MODEL_FEATURES, fills).checkpoint())


def stored_birth_features(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return birth_features(spark, data_dir).checkpoint()


def _train_test(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return before_and_in(stored_birth_features(spark, data_dir), SCORE_WAVE)


def scored_births(model: mdl.FittedModel, births: DataFrame) -> DataFrame:
    return model.transform(births).select(*BIRTH_KEY, F.col("label").cast("int").alias("y"), "probability")


def _fit_and_score(spark: SparkSession, data_dir: str, name: str,
                   settings: mdl.ModelSettings | None = None) -> DataFrame:
    train, test = _train_test(spark, data_dir)
    return scored_births(mdl.fit(name, train, settings or mdl.ModelSettings(), BIRTH_KEY), test)


def fit_logistic_l1(spark: SparkSession, data_dir: str) -> DataFrame:
    """L1 logistic regression trained on earlier waves, scoring 2024 births."""
    return _fit_and_score(spark, data_dir, mdl.LOGISTIC)


def fit_balanced_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced random forest trained on earlier waves, scoring 2024 births."""
    return _fit_and_score(spark, data_dir, mdl.FOREST)


def fit_boosted_shallow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shallow boosted trees trained on earlier waves, scoring 2024 births."""
    return _fit_and_score(spark, data_dir, mdl.SHALLOW)


def fit_boosted_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wider boosted trees trained on earlier waves, scoring 2024 births."""
    return _fit_and_score(spark, data_dir, mdl.WIDE)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature importances of the shallow boosted model (they sum to 1)."""
    tr, _ = _train_test(spark, data_dir)
    model = mdl.fit(mdl.SHALLOW, tr, mdl.ModelSettings(), BIRTH_KEY)
    imp = model.importances(len(MODEL_FEATURES))
    return spark.createDataFrame(list(zip(MODEL_FEATURES, imp)), "feature string, importance double")


def top_features_of(importances: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most important features, ties by name."""
    order = Window.orderBy(F.col("importance").desc(), F.col("feature"))
    return (importances.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select(F.col("rank").cast("int"), "feature", "importance"))


def top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most important features of the shallow boosted model, in order."""
    return top_features_of(feature_importance(spark, data_dir))


# ---------------------------------------------------------------- cross-validation

def fold_metrics(scored: DataFrame, by: Sequence[str], metric: str = "f1") -> DataFrame:
    """Per group: the metric-optimal threshold and seven metrics at it."""
    by = list(by)
    curve = ev.pr_curve(scored, by, "y", "probability")
    thr = ev.select_threshold(curve, metric, by)
    pred = (scored.join(thr.select(*by, "threshold"), by)
            .withColumn("predicted", (F.col("probability") >= F.col("threshold")).cast("int")))
    counts = ev.confusion_counts(pred, by)
    rates = ev.mcc_from_counts(ev.rates_from_counts(counts))
    return (thr.select(*by, "threshold").join(rates, by).join(ev.areas(curve, by), by)
            .select(*by, "threshold", *METRIC_COLUMNS))


def prepared_folds(frame: DataFrame, features: Sequence[str], key: Sequence[str], k: int,
                   settings: mdl.ModelSettings, label: str = "y") -> list[tuple[DataFrame, DataFrame]]:
    """Per fold: fitting rows and held-out rows, filled and stored once for all models.

    Fill values are fitted on each fold's fitting rows.
    """
    ensure_checkpoint_dir(frame.sparkSession)
    folds = stratified_folds(frame, label, key, k, settings.seed).checkpoint()

    def split(f: int) -> tuple[DataFrame, DataFrame]:
        rest = folds.filter(F.col("fold") != f)
        fills = fitted_fills(rest, features)
        held_out = folds.filter(F.col("fold") == f)
        return (assembled(rest, features, fills, label, key).checkpoint(),
                assembled(held_out, features, fills, label, key).checkpoint())

    with ThreadPoolExecutor(settings.parallelism) as pool:
        return list(pool.map(split, range(k)))


Folds = Sequence[tuple[DataFrame, DataFrame]]


def judge_models(parts: Folds, key: Sequence[str], settings: mdl.ModelSettings, names: Sequence[str] = tuple(mdl.MODEL_NAMES),
                 metric: str = "f1", train_key: Sequence[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Fit each model on each fold's fitting rows and score its held-out rows. Returns (fold metrics,
    scored rows). ``train_key`` identifies fitting rows where ``key`` doesn't.

    Boosted models stop when the scored fold's PR area no longer rises, and score with
    their best round.
    """
    train_key = train_key or key

    def fit_fold(task: tuple[str, int]) -> DataFrame:
        name, f = task
        rest, held_out = parts[f]
        if name in mdl.ROUND_SETTING:
            scored, _ = mdl.fit_until_no_gain(name, rest, held_out, settings, train_key)
        else:
            scored = mdl.fit(name, rest, settings, train_key).transform(held_out)
        return scored.select(F.lit(name).alias("modelo"), F.lit(f).alias("fold"), *key,
                             F.col("label").cast("int").alias("y"), "probability")

    # Fits are independent and seeded, and each is a long row of small jobs: submit several at
    # once, those with the most rounds first.
    tasks = sorted(((name, f) for name in names for f in range(len(parts))), key=lambda t: t[0] not in mdl.ROUND_SETTING)
    with ThreadPoolExecutor(settings.parallelism) as pool:
        scored = reduce(DataFrame.unionByName, pool.map(fit_fold, tasks)).checkpoint()
    return fold_metrics(scored, ["modelo", "fold"], metric), scored


def cross_validate(frame: DataFrame, features: Sequence[str], key: Sequence[str],
                   names: Sequence[str] = tuple(mdl.MODEL_NAMES), k: int = 5,
                   settings: mdl.ModelSettings | None = None,
                   label: str = "y", metric: str = "f1") -> tuple[DataFrame, DataFrame]:
    """Stratified k-fold CV of each model. Returns (fold metrics, scored fold rows)."""
    settings = settings or mdl.ModelSettings()
    return judge_models(prepared_folds(frame, features, key, k, settings, label), key, settings, names, metric)


def cross_validate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold CV of the four classifiers on births before 2024."""
    f = birth_features(spark, data_dir).filter(F.col("anio") < SCORE_WAVE)
    metrics, _ = cross_validate(f, MODEL_FEATURES, BIRTH_KEY)
    return metrics.select("modelo", F.col("fold").cast("int"), "threshold", *METRIC_COLUMNS)


def resampled_folds(parts: Folds, features: Sequence[str], key: Sequence[str], seed: int, parallelism: int = 8) -> tuple[Folds, int]:
    """Folds whose fitting rows are oversampled and cleaned, identified by ``row``, and how many rows were added.
    Held-out rows stay as they are and lend no neighbours."""
    def more(part: tuple[DataFrame, DataFrame]) -> tuple[DataFrame, DataFrame, int]:
        x = vector_to_array("features")
        rest = part[0].select(*key, "label", *[x[i].alias(c) for i, c in enumerate(features)])
        rows, added = resample(rest, key, features, "label", seed=seed)
        return mdl.assemble(rows, features).select("row", "label", "features").checkpoint(), part[1], added

    with ThreadPoolExecutor(parallelism) as pool:
        found = list(pool.map(more, parts))
    return [f[:2] for f in found], sum(f[2] for f in found)


def resampling_effect(spark: SparkSession, data_dir: str, seed: int = 42, threshold_metric: str = "f1",
                      drop_features: Sequence[str] = ()) -> DataFrame:
    """Mean fold metrics of each classifier with class weights alone, and with the fitting rows oversampled and cleaned too."""
    settings = mdl.ModelSettings(seed=seed)
    features = [c for c in MODEL_FEATURES if c not in drop_features]
    births = birth_features(spark, data_dir).filter(F.col("anio") < SCORE_WAVE)
    parts = prepared_folds(births, features, BIRTH_KEY, 5, settings)
    more, added = resampled_folds(parts, features, BIRTH_KEY, seed, settings.parallelism)
    plain, _ = judge_models(parts, BIRTH_KEY, settings, metric=threshold_metric)
    changed, _ = judge_models(more, BIRTH_KEY, settings, metric=threshold_metric, train_key=["row"])
    both = (plain.withColumns({"resampled": F.lit(False), "synthetic_rows": F.lit(0).cast("long")})
            .unionByName(changed.withColumns({"resampled": F.lit(True), "synthetic_rows": F.lit(added).cast("long")})))
    return both.groupBy("modelo", "resampled", "synthetic_rows").agg(*[F.avg(c).alias(c) for c in ("auc_roc", "auc_pr", "f1", "mcc")])


def leaderboard(fold_rows: DataFrame) -> DataFrame:
    """Mean fold metrics per model as percent strings; the best by rounded mean PR area."""
    agg = fold_rows.groupBy("modelo").agg(
        *[F.avg(c).alias(c) for c in METRIC_COLUMNS], F.avg("threshold").alias("threshold"))
    rank_key = F.bround(F.col("auc_pr") * 100.0, 2)
    best = F.row_number().over(Window.orderBy(rank_key.desc_nulls_last(), F.col("modelo"))) == 1
    names = {"precision": "Precision", "recall": "Recall", "specificity": "Specificity",
             "f1": "F1", "auc_roc": "AUC_ROC", "auc_pr": "AUC_PR"}
    return agg.select("modelo", *[format_percent(c).alias(n) for c, n in names.items()],
                      F.col("mcc").alias("MCC"), "threshold", best.alias("best"))


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Averaged CV metrics per model, formatted, with the best model flagged."""
    return leaderboard(cross_validate_models(spark, data_dir))


def early_stopping_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per boosted model and CV fold: the best round before 50 rounds without a gain."""
    f = birth_features(spark, data_dir).filter(F.col("anio") < SCORE_WAVE)
    settings = mdl.ModelSettings()
    parts = prepared_folds(f, MODEL_FEATURES, BIRTH_KEY, 5, settings)

    def best_round(task: tuple[str, int]) -> tuple:
        name, fold = task
        _, best = mdl.fit_until_no_gain(name, *parts[fold], settings, BIRTH_KEY)
        limit = getattr(settings, mdl.ROUND_SETTING[name])
        return name, fold, limit, best, best + settings.patience < limit

    tasks = [(name, fold) for name in mdl.ROUND_SETTING for fold in range(len(parts))]
    with ThreadPoolExecutor(settings.parallelism) as pool:
        rows = list(pool.map(best_round, tasks))
    return spark.createDataFrame(
        rows, "modelo string, fold int, max_rounds int, best_round int, stopped_early boolean")


# ---------------------------------------------------------------- training table and selection

def text_columns(df: DataFrame, exclude: Sequence[str]) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, StringType) and f.name not in exclude]


def fit_preparation(master: DataFrame) -> tuple[dict, DataFrame]:
    """What turns master rows into features: fill values, and the code of each text answer.

    The codes are a table (``column_name``, ``value``, ``code``): columns may have any number of answers."""
    protect = [*ID_COLUMNS, "anio"]
    cols = [c for c in master.columns if c not in protect]
    text = text_columns(master, protect)
    numeric = [c for c in cols if c not in text and isinstance(master.schema[c].dataType, NumericType)]
    cleaned = master.select(*[blank_to_null(c).alias(c) for c in text])
    modes = {}
    if text:
        long = cleaned.unpivot([], text, "column_name", "value").filter(F.col("value").isNotNull())
        counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
        for r in counts.groupBy("column_name").agg(
                F.min_by("value", F.struct(-F.col("n"), "value")).alias("mode")).collect():
            modes[r["column_name"]] = r["mode"]
    fills = fitted_fills(master, numeric) if numeric else {}
    filled = master.select(*[F.coalesce(blank_to_null(c), F.lit(modes.get(c))).alias(c)
                             for c in text], *ID_COLUMNS)
    vocabulary = (text_encodings(filled, text, ID_COLUMNS).select("column_name", "value", "code") if text
                  else master.sparkSession.range(0).selectExpr("'' column_name", "'' value", "0 code"))
    return {"fills": fills, "modes": modes, "numeric": numeric, "text": text}, vocabulary


def apply_preparation(master: DataFrame, prep: dict, vocabulary: DataFrame) -> DataFrame:
    """Impute, encode text, label and drop leaking columns, ids and wave passed through.

    Answers that the vocabulary lacks share the code after its last one."""
    unseen = {r["column_name"]: r["code"] + 1 for r in vocabulary.groupBy("column_name").agg(F.max("code").alias("code")).collect()}
    out = master
    for c in prep["text"]:
        answer = F.lower(F.coalesce(blank_to_null(c), F.lit(prep["modes"].get(c))))
        codes = vocabulary.filter(F.col("column_name") == c).select(F.col("value").alias(c), F.col("code").alias("_code"))
        code = F.when(F.col(c).isNotNull(), F.coalesce("_code", F.lit(unseen.get(c, 0))))
        out = out.withColumn(c, answer).join(codes, c, "left").withColumn(c, code).drop("_code")
    for c, v in prep["fills"].items():
        out = out.withColumn(c, F.coalesce(F.col(c).cast("double"), F.lit(v)))
    out = out.withColumn(LABEL, low_weight("peso_bebe_nacimiento_gr", "sexo_bebe"))
    drop = [c for c in leaking_columns(out.columns) if c != LABEL]
    return out.drop(*drop)


def training_table_from_master(master: DataFrame, prep: dict, vocabulary: DataFrame, test_size: float = 0.3,
                               seed: int = 42) -> DataFrame:
    ensure_checkpoint_dir(master.sparkSession)
    t = apply_preparation(master, prep, vocabulary)
    # The split counts, ranks and marks these rows: encode them once.
    t = content_dedupe(t, ID_COLUMNS, [F.col(c) for c in ID_COLUMNS]).checkpoint()
    key = [*ID_COLUMNS, "anio"]
    return stratified_split(t, ["anio", LABEL], key, test_size, seed)


def feature_columns(table: DataFrame) -> list[str]:
    return [c for c in table.columns if c not in (*NON_FEATURES, LABEL, "split")]


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Master table imputed, encoded, labelled, leak-free, deduped and split 70/30."""
    ensure_checkpoint_dir(spark)
    # The preparation fits several statistics over the master table: store it once.
    master = master_table(spark, data_dir).checkpoint()
    prep, vocabulary = fit_preparation(master)
    return training_table_from_master(master, prep, vocabulary.checkpoint())


# ---------------------------------------------------------------- resumable stages

def input_state(spark: SparkSession, data_dir: str) -> list[str]:
    """Name, time, size and file count of every table in a folder; it changes with the data."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(data_dir)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    state = []
    for table in fs.listStatus(folder):
        size = fs.getContentSummary(table.getPath())
        state.append(f"{table.getPath()}|{table.getModificationTime()}|{size.getLength()}|{size.getFileCount()}")
    return sorted(state)


def run_folder(spark: SparkSession, data_dir: str, tag: str = "") -> str:
    """The stage folder of one state of the input: reruns resume there, changed data start anew."""
    digest = hashlib.sha1("\n".join([*input_state(spark, data_dir), tag]).encode()).hexdigest()[:16]
    return f"{work_root(spark)}/natalis/runs/{digest}"


def _done(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS")
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def stage(spark: SparkSession, path: str, build, partition: Sequence[str] = ()) -> DataFrame:
    """The table stored at ``path``, built if it isn't there. It is written elsewhere and then moved, so readers
    never meet half of it; of two runs that build it at once, the first to end gives the table."""
    if not _done(spark, path):
        new = f"{path}-{uuid.uuid4().hex}"
        build().write.partitionBy(*partition).parquet(new)
        hadoop, gateway = spark.sparkContext._jvm.org.apache.hadoop.fs, spark.sparkContext._gateway
        files = hadoop.FileContext.getFileContext(hadoop.Path(new).toUri(), spark.sparkContext._jsc.hadoopConfiguration())
        try:
            files.rename(hadoop.Path(new), hadoop.Path(path), gateway.new_array(hadoop.Options.Rename, 0))
        except Py4JJavaError:
            if not _done(spark, path):
                raise
    return spark.read.parquet(path)


def run_selection(spark: SparkSession, data_dir: str, tag: str = "",
                  waves: Sequence[int] | None = None, *, settings: mdl.ModelSettings | None = None,
                  threshold_metric: str = "f1", drop_features: Sequence[str] = ()) -> dict:
    """Master table -> training table -> CV leaderboard -> refit winner -> scored hold-out,
    importances and saved model. Each stage is stored and reused on a rerun with the same choices.

    ``settings`` holds the seed of split, folds and models; ``threshold_metric`` is what the decision
    threshold maximises; ``drop_features`` are columns that no model may use."""
    settings = settings or mdl.ModelSettings()
    root = run_folder(spark, data_dir, f"{tag}|{settings}|{threshold_metric}|{sorted(drop_features)}")
    ensure_checkpoint_dir(spark)

    def master():
        m = master_table(spark, data_dir)
        return m.filter(F.col("anio").isin(*waves)) if waves else m

    m = stage(spark, f"{root}/master", master)
    fitted: list = []

    def preparation() -> tuple[dict, DataFrame]:
        if not fitted:
            fitted.extend(fit_preparation(m))
        return fitted[0], fitted[1]

    vocabulary = stage(spark, f"{root}/vocabulary", lambda: preparation()[1])
    prep = json.loads(stage(spark, f"{root}/preparation", lambda: spark.createDataFrame(
        [(json.dumps(preparation()[0]),)], "prep string").coalesce(1)).first()[0])
    t = stage(spark, f"{root}/training_table", lambda: training_table_from_master(m, prep, vocabulary, seed=settings.seed))
    feats = [c for c in feature_columns(t) if c not in drop_features]
    key = [*ID_COLUMNS, "anio"]
    train = t.filter(F.col("split") == "train").withColumnRenamed(LABEL, "y")
    cv = stage(spark, f"{root}/cv_folds",
               lambda: cross_validate(train, feats, key, settings=settings, metric=threshold_metric)[0])
    board = stage(spark, f"{root}/metricas_modelo", lambda: leaderboard(cv))
    best = board.filter("best").first()
    name, threshold = best["modelo"], float(best["threshold"])
    model_path = f"{root}/model"
    fills = fitted_fills(train, feats)
    if not _done(spark, model_path + "/meta"):
        model = mdl.fit(name, assembled(train, feats, fills, "y", key).checkpoint(),
                        settings, key)
        mdl.save_fitted(model, model_path, {"threshold": threshold, "features": feats,
                                            "fills": fills, "preparation": prep, "vocabulary": f"{root}/vocabulary",
                                            "settings": asdict(settings)})
    model, extra = mdl.load_fitted(model_path)

    def scored():
        test = t.filter(F.col("split") == "test").withColumnRenamed(LABEL, "y")
        s = model.transform(assembled(test, feats, fills, "y", key))
        s = s.select(*key, F.col("label").cast("int").alias("real"), "probability")
        # Some births have no member id, so missing ids meet; one context row for each birth.
        context = m.drop(*[c for c in leaking_columns(m.columns)]).dropDuplicates(key)
        return lookup_join(s, context, key, null_safe=True).withColumn(
            "predicted", (F.col("probability") >= F.lit(threshold)).cast("int"))

    scored_rows = stage(spark, f"{root}/datos_con_probabilidad", scored)
    importances = stage(spark, f"{root}/importancia_variables", lambda: spark.createDataFrame(
        list(zip(feats, model.importances(len(feats)))), "feature string, importance double"))
    return {"root": root, "leaderboard": board, "scored": scored_rows,
            "importances": importances, "model_path": model_path, "model": name,
            "threshold": threshold}


def train_and_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """CV leaderboard of the four models on the training split; ``best`` marks the refit winner."""
    return run_selection(spark, data_dir)["leaderboard"]


def risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored hold-out births with readable master-table context; tables and model saved."""
    return run_selection(spark, data_dir)["scored"]


def score_with_saved(spark: SparkSession, model_path: str, master: DataFrame) -> DataFrame:
    """Score master-table rows with a saved model, its fills, encodings and threshold."""
    model, extra = mdl.load_fitted(model_path)
    t = apply_preparation(master, extra["preparation"], spark.read.parquet(extra["vocabulary"]))
    feats, fills = extra["features"], extra["fills"]
    for c in feats:
        if c not in t.columns:
            t = t.withColumn(c, F.lit(None).cast("double"))
    key = [*ID_COLUMNS, "anio"]
    s = model.transform(assembled(t.withColumn("y", F.col(LABEL)), feats, fills, "y", key))
    thr = float(extra["threshold"])
    return s.select(*key, "probability",
                    (F.col("probability") >= F.lit(thr)).cast("int").alias("predicted"),
                    F.lit(thr).alias("threshold"))


def score_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save on the earlier waves, then load the model and score the newest wave."""
    m = master_table(spark, data_dir)
    waves = sorted(r["anio"] for r in m.select("anio").distinct().collect())
    newest = waves[-1]
    run = run_selection(spark, data_dir, tag=f"before-{newest}", waves=waves[:-1])
    return score_with_saved(spark, run["model_path"], m.filter(F.col("anio") == newest))


def end_to_end_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw tables to module tables, model comparison, scored hold-out and saved model.

    Every stage is stored under one run folder and reused when the run resumes.
    Returns one row per stage with its stored row count.
    """
    from natalis.plans.modules import MODULE_BUILDERS, build_module
    run = run_selection(spark, data_dir)
    root, rows = run["root"], []
    for name in MODULE_BUILDERS:
        path = f"{root}/modules/{name}"
        stage(spark, path, lambda: build_module(spark, data_dir, name), ["anio"])
        rows.append((name, path))
    for name in ("master", "training_table", "cv_folds", "metricas_modelo",
                 "datos_con_probabilidad", "importancia_variables"):
        rows.append((name, f"{root}/{name}"))
    summary = spark.createDataFrame(rows, "stage string, path string")
    counts = [(p, spark.read.parquet(p).count()) for _, p in rows]
    c = spark.createDataFrame(counts, "path string, rows long")
    return summary.join(c, "path").select("stage", "rows", "path") \
        .withColumn("model", F.lit(run["model"])).withColumn("threshold", F.lit(run["threshold"]))

