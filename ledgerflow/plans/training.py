"""Training: one tax-category classifier per (market, expense-type key), all in one job.

Steps: labelled rows once per row_id -> first-wins expense type as key ->
per-key facts (rows, classes, tokens) -> deterministic 80/20 hold-out ->
fit on the train part, score the test part, evaluate -> refit on all rows
of each trained key -> model tables, registry, results, metrics.

Every key of every market is a group of the same relational plan, so the
job is a fixed number of stages whatever the number of keys.  The keyed
training rows feed several branches and are materialised once into the
shared checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.defaults import (DEFAULT_PROCESS_TYPES, KEY_COLUMNS, TARGET_COLUMN, TEXT_COLUMN,
                                 allowed_classes)
from ledgerflow.functions.text import DEFAULT_SEASONAL_WORDS, seasonal_words, tokens
from ledgerflow.operators import holdout as H
from ledgerflow.operators import labelled as LB
from ledgerflow.operators import naive_bayes as NB
from ledgerflow.operators import tfidf as TF
from ledgerflow.plans.mapping import unmatched_rows
from ledgerflow.runtime import cut_lineage
from ledgerflow.sources.tables import read_table

GROUP = ["market", "key"]


def keyed_rows(spark: SparkSession, base_dir: str,
               process_types: Sequence[str] = DEFAULT_PROCESS_TYPES,
               market_params: DataFrame | None = None) -> DataFrame:
    """Training rows with key and class (once per row_id, allowed label, mapped)."""
    rows = LB.keyed_training_rows(read_table(spark, base_dir, "journal_training"),
                                  read_table(spark, base_dir, "account_map"), process_types, market_params)
    return rows.select("row_id", "market", "gl_account", "journal_text", "tax_category", "key", "class")


def filter_labelled(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training lines with a present, non-blank label allowed in their market."""
    return LB.filter_labelled(read_table(spark, base_dir, "journal_training"))


def key_profile(spark: SparkSession, base_dir: str,
                process_types: Sequence[str] = DEFAULT_PROCESS_TYPES) -> DataFrame:
    """Rows, classes and smallest class per (market, key)."""
    return LB.key_profile(keyed_rows(spark, base_dir, process_types)).select(
        "market", "key", "n_rows", "n_classes", "min_class_rows", "stratified", "single_class")


def composite_key(spark: SparkSession, base_dir: str,
                  process_types: Sequence[str] = DEFAULT_PROCESS_TYPES,
                  key_cols: Sequence[str] = ("expense_type", "ledger")) -> DataFrame:
    """Model key of every training line from its key columns joined with '_'."""
    rows = LB.with_expense_type(read_table(spark, base_dir, "journal_training"),
                                read_table(spark, base_dir, "account_map"), process_types)
    return LB.composite_key(rows, key_cols).select("row_id", "market", "key")


def vocab_gates(spark: SparkSession, base_dir: str,
                process_types: Sequence[str] = DEFAULT_PROCESS_TYPES,
                seasonal: str | Iterable[str] = DEFAULT_SEASONAL_WORDS) -> DataFrame:
    """Keys to skip because no token survives cleaning or all texts are blank."""
    return LB.vocab_gates(keyed_rows(spark, base_dir, process_types), seasonal_words(seasonal))


def tfidf_terms(spark: SparkSession, base_dir: str,
                process_types: Sequence[str] = DEFAULT_PROCESS_TYPES,
                seasonal: str | Iterable[str] = DEFAULT_SEASONAL_WORDS) -> DataFrame:
    """Smoothed, L2-normalised tf-idf weight of every term of every training row."""
    words = seasonal_words(seasonal)
    rows = keyed_rows(spark, base_dir, process_types)
    counts = TF.term_counts(rows, "row_id", words)
    vocab = TF.vocabulary(counts, rows)
    return TF.weights(counts, vocab, "row_id")


def approx_key_vocab(spark: SparkSession, base_dir: str,
                     process_types: Sequence[str] = DEFAULT_PROCESS_TYPES,
                     seasonal: str | Iterable[str] = DEFAULT_SEASONAL_WORDS,
                     rsd: float = 0.01) -> DataFrame:
    """Estimated distinct terms per key (HyperLogLog++), to size model tables up front.

    The sketch is merged from partial aggregates, so the estimate costs one
    pass and no shuffle of the terms themselves.
    """
    words = seasonal_words(seasonal)
    rows = keyed_rows(spark, base_dir, process_types)
    # Rows are unique and each has one first (or no) term, so no distinct count is needed.
    exploded = rows.select(*GROUP, F.posexplode_outer(tokens("journal_text", words)).alias("pos", "term"))
    g = exploded.groupBy(*GROUP).agg(
        F.count(F.when(F.coalesce("pos", F.lit(0)) == 0, 1)).alias("n_rows"),
        F.approx_count_distinct("term", rsd).cast("double").alias("vocab_size"),
        F.count("term").alias("_n_terms"))
    return g.filter(F.col("_n_terms") > 0).drop("_n_terms")


class TrainingRun:
    """Shared intermediate results of one training run (built lazily, materialised once)."""

    def __init__(self, spark: SparkSession, base_dir: str,
                 process_types: Sequence[str] = DEFAULT_PROCESS_TYPES,
                 seasonal: str | Iterable[str] = DEFAULT_SEASONAL_WORDS,
                 materialise: bool = True, market_params: DataFrame | None = None, rows: DataFrame | None = None):
        """``rows`` may give the keyed training rows, from a written table, instead of those of ``base_dir``."""
        self.spark = spark
        self.base_dir = base_dir
        self.process_types = list(process_types)
        self.seasonal_text = seasonal if isinstance(seasonal, str) else ",".join(seasonal)
        self.words = seasonal_words(seasonal)
        self.materialise = materialise
        if rows is None:
            rows = keyed_rows(spark, base_dir, process_types, market_params)
            rows = cut_lineage(rows) if materialise else rows
        self.rows = rows
        self.types = self._keep(LB.key_types(self.rows, self.words))
        trained = self.types.filter(F.col("type") == "trained").select(*GROUP, "n_rows", "stratified")
        self.trained_rows = self.rows.join(trained.select(*GROUP), GROUP, "left_semi")
        self._trained_keys = trained
        self._split = None
        self._final = None
        self._classes = None

    def _keep(self, df: DataFrame) -> DataFrame:
        return cut_lineage(df) if self.materialise else df

    def _fit(self, rows: DataFrame) -> NB.NaiveBayesModel:
        if self._classes is None:  # of the written rows: a short scan of one column
            self._classes = NB.found_classes(self.rows)
        return NB.fit(rows, "row_id", self.words, self._classes, keep=self._keep)

    def split(self) -> DataFrame:
        """Train/test assignment, materialised: it feeds the fit, the scoring and the truth."""
        if self._split is None:
            self._split = self._keep(H.split(self.trained_rows, self._trained_keys, "row_id"))
        return self._split

    def evaluation(self) -> DataFrame:
        """Per (market, key, label) hold-out scores of models fitted on the train part."""
        s = self.split()
        model = self._fit(s.filter(~F.col("is_test")))
        test = s.filter(F.col("is_test"))
        scored = NB.score(test, model, "row_id", self.words).select(*GROUP, "row_id", "prediction")
        truth = test.select(*GROUP, "row_id", "class").join(scored, [*GROUP, "row_id"], "left")
        return H.evaluate(truth)

    def final_model(self) -> NB.NaiveBayesModel:
        """Models refitted on all rows of every trained key."""
        if self._final is None:
            self._final = self._fit(self.trained_rows)
        return self._final

    def results(self) -> DataFrame:
        """One row per (market, key): outcome, sizes, hold-out scores, class found."""
        ev = self.evaluation().groupBy(*GROUP).agg(
            F.first("accuracy").alias("test_accuracy"), F.first("macro_f1").alias("test_f1_macro"))
        t = self.types.join(ev, GROUP, "left")
        trained = F.col("type") == "trained"
        single = F.col("type") == "single_class"
        test_size = F.floor((F.col("n_rows") + 4) / 5)
        return t.select(
            *GROUP, "type", "n_rows",
            F.when(trained, F.col("n_rows") - test_size).when(single, F.col("n_rows")).cast("bigint").alias("train_size"),
            F.when(trained, test_size).when(single, F.lit(0)).cast("bigint").alias("test_size"),
            F.when(trained, F.col("test_accuracy")).alias("test_accuracy"),
            F.when(trained, F.col("test_f1_macro")).alias("test_f1_macro"),
            "class_found")


def summarize_results(results: DataFrame) -> DataFrame:
    """Per market: groups, saved models, multi/single-class counts, rows, sizes, mean scores."""
    trained = F.col("type") == "trained"
    saved = F.col("type").isin("trained", "single_class")
    return results.groupBy("market").agg(
        F.count("*").alias("groups"),
        F.count(F.when(saved, 1)).alias("models"),
        F.count(F.when(trained, 1)).alias("multi_class"),
        F.count(F.when(F.col("type") == "single_class", 1)).alias("single_class"),
        F.coalesce(F.sum(F.when(saved, F.col("n_rows"))), F.lit(0)).cast("bigint").alias("rows_loaded"),
        F.coalesce(F.sum("train_size"), F.lit(0)).cast("bigint").alias("train_rows"),
        F.coalesce(F.sum("test_size"), F.lit(0)).cast("bigint").alias("test_rows"),
        F.avg(F.when(trained, F.col("test_accuracy"))).alias("mean_accuracy"),
        F.avg(F.when(trained, F.col("test_f1_macro"))).alias("mean_f1"))


SUMMARY_METRICS = [("Total_key_groups", "groups"), ("Total_models_saved", "models"),
                   ("Total_multiclass_groups", "multi_class"), ("Total_singleclass_groups", "single_class"),
                   ("Total_rows_loaded", "rows_loaded"), ("Total_train_records", "train_rows"),
                   ("Total_test_records", "test_rows")]


def metric_table(results: DataFrame, unmatched: DataFrame, summary: DataFrame) -> DataFrame:
    """Metric rows: one per key, the unmatched-account count, and summary totals.

    Steps count up per outcome in ascending key order: 1.. trained,
    100.. single class, 200.. skipped.  The window is partitioned by market
    and outcome over the per-key result table, which has one row per key.
    """
    from pyspark.sql import Window
    kind_base = (F.when(F.col("type") == "trained", 1).when(F.col("type") == "single_class", 100)
                 .otherwise(200))
    w = Window.partitionBy("market", kind_base).orderBy("key")
    remarks = (F.when(F.col("type") == "trained", F.lit("TRAINED"))
               .when(F.col("type") == "single_class", F.concat(F.lit("SINGLE_CLASS : only "), F.col("class_found"), F.lit(" found")))
               .when(F.col("type") == "skipped_vocab", F.lit("SKIPPED : empty vocabulary after preprocessing"))
               .otherwise(F.lit("SKIPPED : empty text")))
    per_key = results.select(
        "market", F.col("key").alias("name"), (kind_base + F.row_number().over(w) - 1).cast("int").alias("step"),
        F.when(F.col("type") == "trained", F.col("test_accuracy")).otherwise(F.lit(0.0)).alias("value"),
        remarks.alias("remarks"))
    un = (unmatched.select("market", "gl_account").distinct()
          .groupBy("market").agg(F.count("*").cast("double").alias("value"))
          .select("market", F.lit("unmatched_accounts").alias("name"), F.lit(0).alias("step"), "value",
                  F.lit("UNMATCHED").alias("remarks")))
    pairs = F.array(*[F.struct(F.lit(n).alias("name"), F.col(c).cast("double").alias("value"))
                      for n, c in SUMMARY_METRICS])
    summ = (summary.select("market", F.explode(pairs).alias("p"))
            .select("market", "p.name", F.lit(9999).alias("step"), "p.value", F.lit("SUMMARY").alias("remarks")))
    return per_key.unionByName(un).unionByName(summ)


def registry_table(results: DataFrame, process_types: Sequence[str], seasonal_text: str) -> DataFrame:
    """One registry row per market: parameters of the run and keys with a saved model."""
    saved = F.col("type").isin("trained", "single_class")
    g = results.groupBy("market").agg(
        F.array_sort(F.collect_list(F.when(saved, F.col("key")))).alias("model_keys"))
    return g.select(
        "market", F.array(*[F.lit(c) for c in KEY_COLUMNS]).alias("key_cols"),
        F.lit(TEXT_COLUMN).alias("text_column"), F.lit(TARGET_COLUMN).alias("target_column"),
        allowed_classes("market").alias("allowed_class"), F.lit(seasonal_text).alias("seasonal_words"),
        F.array(*[F.lit(p) for p in process_types]).alias("process_types"),
        "model_keys", F.size("model_keys").alias("n_models"))


def _run(spark, base_dir, process_types, seasonal) -> TrainingRun:
    return TrainingRun(spark, base_dir, process_types, seasonal)


def train_term_stats(spark: SparkSession, base_dir: str,
                     process_types: Sequence[str] = DEFAULT_PROCESS_TYPES,
                     seasonal: str | Iterable[str] = DEFAULT_SEASONAL_WORDS) -> DataFrame:
    """Class log-priors and smoothed term log-probabilities of every trained key."""
    return NB.term_stats(_run(spark, base_dir, process_types, seasonal).final_model())


def split_stratified(spark: SparkSession, base_dir: str,
                     process_types: Sequence[str] = DEFAULT_PROCESS_TYPES,
                     seasonal: str | Iterable[str] = DEFAULT_SEASONAL_WORDS) -> DataFrame:
    """Train/test assignment of every row of every trained key."""
    return _run(spark, base_dir, process_types, seasonal).split().select(
        *GROUP, "row_id", "tax_category", "is_test")


def eval_holdout(spark: SparkSession, base_dir: str,
                 process_types: Sequence[str] = DEFAULT_PROCESS_TYPES,
                 seasonal: str | Iterable[str] = DEFAULT_SEASONAL_WORDS) -> DataFrame:
    """Per-class precision, recall and F1 on held-out rows, with macro F1 and accuracy."""
    return _run(spark, base_dir, process_types, seasonal).evaluation()


def train_tax_models(spark: SparkSession, base_dir: str,
                     process_types: Sequence[str] = DEFAULT_PROCESS_TYPES,
                     seasonal: str | Iterable[str] = DEFAULT_SEASONAL_WORDS) -> DataFrame:
    """Outcome, hold-out sizes and scores of every (market, key) model."""
    return _run(spark, base_dir, process_types, seasonal).results()


def train_summary(spark: SparkSession, base_dir: str,
                  process_types: Sequence[str] = DEFAULT_PROCESS_TYPES,
                  seasonal: str | Iterable[str] = DEFAULT_SEASONAL_WORDS) -> DataFrame:
    """Per-market summary of a training run."""
    return summarize_results(_run(spark, base_dir, process_types, seasonal).results())


def metric_rows(spark: SparkSession, base_dir: str,
                process_types: Sequence[str] = DEFAULT_PROCESS_TYPES,
                seasonal: str | Iterable[str] = DEFAULT_SEASONAL_WORDS) -> DataFrame:
    """Metric rows of a training run (keys, unmatched accounts, totals)."""
    results = _run(spark, base_dir, process_types, seasonal).results()
    return metric_table(results, unmatched_rows(spark, base_dir, process_types), summarize_results(results))


def model_registry(spark: SparkSession, base_dir: str,
                   process_types: Sequence[str] = DEFAULT_PROCESS_TYPES,
                   seasonal: str | Iterable[str] = DEFAULT_SEASONAL_WORDS) -> DataFrame:
    """Registry row per market: run parameters and the keys with a saved model."""
    run = _run(spark, base_dir, process_types, seasonal)
    return registry_table(run.types, run.process_types, run.seasonal_text)


def write_model_tables(model: NB.NaiveBayesModel, out_dir: str) -> None:
    """Write ``models/priors``, ``models/terms`` and ``models/vocabulary`` under ``out_dir``, partitioned by market."""
    stats = NB.term_stats(model)
    for name, table in {
            "priors": stats.select("market", "key", "class", "log_prior").distinct(),
            "terms": stats.select("market", "key", "class", "term", "weight_sum", "log_prob"),
            "vocabulary": model.terms.select("market", "key", "term", "df", "idf")}.items():
        table.write.mode("errorifexists").partitionBy("market").parquet(f"{out_dir}/models/{name}")


def run_training(spark: SparkSession, base_dir: str, out_dir: str,
                 process_types: Sequence[str] = DEFAULT_PROCESS_TYPES,
                 seasonal: str | Iterable[str] = DEFAULT_SEASONAL_WORDS) -> dict[str, str]:
    """Train every model and write all training tables under ``out_dir``.

    Writes: ``results`` (per key), ``models/priors``, ``models/terms``,
    ``models/vocabulary`` (partitioned by market), ``registry``, ``metrics``
    (stamped with the run time in UTC, plus run description rows) and
    ``unmatched_accounts``.  Each table goes to a new folder; nothing is
    overwritten.
    """
    run = _run(spark, base_dir, process_types, seasonal)
    results = cut_lineage(run.results())
    model = run.final_model()
    paths = {n: f"{out_dir}/{n}" for n in
             ["results", "models/priors", "models/terms", "models/vocabulary", "registry", "metrics",
              "unmatched_accounts"]}
    results.write.mode("errorifexists").parquet(paths["results"])
    write_model_tables(model, out_dir)
    registry_table(results, run.process_types, run.seasonal_text).write.mode("errorifexists").parquet(paths["registry"])
    unmatched = unmatched_rows(spark, base_dir, process_types)
    unmatched.groupBy("market", "gl_account").agg(F.count("*").alias("n_rows")) \
        .write.mode("errorifexists").parquet(paths["unmatched_accounts"])
    metrics = metric_table(results, unmatched, summarize_results(results))
    description = F.array(*[F.struct(F.lit(n).alias("name"), v.alias("remarks")) for n, v in [
        ("text_column", F.lit(TEXT_COLUMN)), ("target_column", F.lit(TARGET_COLUMN)),
        ("allowed_classes", F.array_join(allowed_classes("market"), ",")),
        ("seasonal_words", F.lit(run.seasonal_text)), ("market", F.col("market")),
        ("process_types", F.lit(",".join(run.process_types))), ("key_columns", F.lit(",".join(KEY_COLUMNS)))]])
    desc_rows = (results.select("market").distinct().select("market", F.explode(description).alias("d"))
                 .select("market", "d.name", F.lit(-1).alias("step"), F.lit(None).cast("double").alias("value"),
                         "d.remarks"))
    (metrics.unionByName(desc_rows).withColumn("timestamp", F.current_timestamp())
     .write.mode("errorifexists").parquet(paths["metrics"]))
    return paths


def default_market_params(spark: SparkSession, base_dir: str,
                          process_types: Sequence[str] = DEFAULT_PROCESS_TYPES) -> DataFrame:
    """Run parameters per market of the training table: the given process types, default classes."""
    markets = read_table(spark, base_dir, "journal_training").select("market").distinct()
    return markets.select("market", F.array(*[F.lit(p) for p in process_types]).alias("process_types"),
                          allowed_classes("market").alias("allowed_classes"))


def train_multi_market(spark: SparkSession, base_dir: str, market_params: DataFrame | None = None,
                       seasonal: str | Iterable[str] = DEFAULT_SEASONAL_WORDS) -> DataFrame:
    """Train every market in one job, each with its own process types and allowed classes.

    ``market_params`` has (market, process_types array, allowed_classes
    array), one row per market; markets without a row are not trained.
    Defaults to every market of the training table with the default
    parameters.
    """
    params = market_params if market_params is not None else default_market_params(spark, base_dir)
    return TrainingRun(spark, base_dir, DEFAULT_PROCESS_TYPES, seasonal, market_params=params).results()


def eval_accuracy(spark: SparkSession, base_dir: str,
                  process_types: Sequence[str] = DEFAULT_PROCESS_TYPES,
                  seasonal: str | Iterable[str] = DEFAULT_SEASONAL_WORDS) -> DataFrame:
    """Hold-out accuracy per trained (market, key): share of test rows predicted correctly."""
    ev = _run(spark, base_dir, process_types, seasonal).evaluation()
    return ev.groupBy(*GROUP).agg(F.first("accuracy").alias("accuracy"), F.sum("support").alias("test_rows"))


def eval_macro_f1(spark: SparkSession, base_dir: str,
                  process_types: Sequence[str] = DEFAULT_PROCESS_TYPES,
                  seasonal: str | Iterable[str] = DEFAULT_SEASONAL_WORDS) -> DataFrame:
    """Hold-out macro F1 per trained (market, key), over labels seen as truth or prediction."""
    ev = _run(spark, base_dir, process_types, seasonal).evaluation()
    return ev.groupBy(*GROUP).agg(F.avg("f1").alias("macro_f1"), F.count("*").alias("n_labels"))
