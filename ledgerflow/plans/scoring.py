"""Scoring: predict each journal line's tax category and apply the finance rules.

Lines are taken once per line_id, keyed by their first-wins expense type and
scored by their key's model.  Keys come in three kinds (from the training
run): trained (naive Bayes over two or more classes), single class (always
that class, confidence 1) and no model (prediction null, confidence 0).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.defaults import DEFAULT_PROCESS_TYPES
from ledgerflow.functions.text import DEFAULT_SEASONAL_WORDS, clean_text, seasonal_words
from ledgerflow.operators import naive_bayes as NB
from ledgerflow.operators import netoff as N
from ledgerflow.operators import rules as R
from ledgerflow.operators.mapping import mapped_only, with_first_wins
from ledgerflow.plans.training import TrainingRun
from ledgerflow.runtime import cut_lineage, cut_lineage_by, partitions_for
from ledgerflow.sources.tables import lines_once, read_table

GROUP = ["market", "key"]

# Explanation shown instead of influence words when an overwrite rule decides.
RULE_REASONS = {
    1: "Overwrite rule since PREV in Journal Source",
    2: "Overwrite rule for Payment",
    3: "Overwrite rule based on Text Chatfield Column",
    4: "Overwrite rule based on Text, Prediction and Threshold",
}


class StoredModels:
    """Models read back from the tables ``training.run_training`` wrote (train once, score many).

    Offers what scoring needs from a training run: per-key ``types``, the
    naive Bayes model (``final_model()``) and the seasonal ``words``, all
    taken from the training output folder and its registry.  ``words``
    replaces the registry's, for texts that are clean already.
    """

    def __init__(self, spark: SparkSession, training_dir: str, words: list[str] | None = None):
        def read(name: str, schema: str | None = None) -> DataFrame:
            reader = spark.read.schema(schema) if schema else spark.read  # a run may have trained no model
            return reader.parquet(f"{training_dir}/{name}")

        results = read("results")
        self.types = results.select(*GROUP, "type", "n_rows", "class_found")
        if words is None:
            registry = read("registry").select("seasonal_words").distinct().collect()
            words = seasonal_words(registry[0][0] if registry else "")
        self.words = words
        priors = read("models/priors", "market string, key string, class string, log_prior double")
        classes = NB.found_classes(priors)
        keys = priors.groupBy(*GROUP).agg(*[F.max(F.when(F.col("class") == c, F.col("log_prior"))).alias(f"prior_{i}")
                                            for i, c in enumerate(classes)])
        terms = read("models/terms", "market string, key string, class string, term string, log_prob double").groupBy(*GROUP, "term").agg(
            *[F.max(F.when(F.col("class") == c, F.col("log_prob"))).alias(f"lp_{i}") for i, c in enumerate(classes)])
        vocab = read("models/vocabulary", "market string, key string, term string, df long, idf double").select(*GROUP, "term", "df", "idf")
        # Scoring reads the terms several times.
        terms = cut_lineage(terms.join(NB.by_term(vocab), [*GROUP, "term"]), "stored-terms")
        self._model = NB.NaiveBayesModel(terms=terms, keys=keys, classes=classes)

    def final_model(self) -> NB.NaiveBayesModel:
        return self._model


def keyed_lines(lines: DataFrame, amap: DataFrame, process_types: Sequence[str]) -> DataFrame:
    """Lines once per line_id with ``key`` = first-wins expense type ('' when none)."""
    return with_first_wins(lines_once(lines), amap, process_types).withColumn("key", F.col("expense_type"))


def score_lines(lines: DataFrame, run: TrainingRun | StoredModels, with_influence: bool = True, own_ids: bool = False) -> DataFrame:
    """Score keyed lines (market, key, line_id, journal_text) in one pass; ``own_ids`` says that each line_id comes once.

    Returns (market, key, line_id, type, prediction, confidence,
    probabilities, influence): trained keys by naive Bayes, single-class
    keys their class with confidence 1, other lines null with confidence 0.
    """
    # One row per key, joined last, so that words are moved without it.
    types = run.types.select(*GROUP, "type", "class_found")
    s = NB.score(lines, run.final_model(), "line_id", run.words, with_influence=with_influence, own_ids=own_ids).join(types, GROUP, "left")
    trained = F.col("type") == "trained"
    single = F.col("type") == "single_class"
    return s.select(
        *GROUP, "line_id", "type",
        F.when(trained, F.col("prediction")).when(single, F.col("class_found")).alias("prediction"),
        F.when(trained, F.col("confidence")).when(single, F.lit(1.0)).otherwise(F.lit(0.0)).alias("confidence"),
        F.when(trained, F.col("probabilities")).alias("probabilities"),
        F.when(trained, F.col("influence")).otherwise(F.array().cast("array<string>")).alias("influence"))


def stored_or_new_models(spark: SparkSession, base_dir: str, process_types: Sequence[str], seasonal: str | Iterable[str],
                         models: str | None) -> TrainingRun | StoredModels:
    return StoredModels(spark, models) if models else TrainingRun(spark, base_dir, process_types, seasonal)


def _scored(spark: SparkSession, base_dir: str, process_types: Sequence[str],
            seasonal: str | Iterable[str], with_influence: bool = False, models: str | None = None) -> DataFrame:
    run = stored_or_new_models(spark, base_dir, process_types, seasonal, models)
    lines = keyed_lines(read_table(spark, base_dir, "journal_lines").select(
        "line_id", "market", "gl_account", "journal_text"), read_table(spark, base_dir, "account_map"),
        process_types)
    return score_lines(lines, run, with_influence)


def score_documents(spark: SparkSession, base_dir: str,
                    process_types: Sequence[str] = DEFAULT_PROCESS_TYPES,
                    seasonal: str | Iterable[str] = DEFAULT_SEASONAL_WORDS, models: str | None = None) -> DataFrame:
    """Predicted tax category and its probability for every journal line.

    ``models`` may name a folder written by ``training.run_training``; the
    stored models are used instead of training within this job.
    """
    return _scored(spark, base_dir, process_types, seasonal, models=models).select(
        "line_id", "market", "key", "prediction", "confidence")


def class_probabilities(spark: SparkSession, base_dir: str,
                        process_types: Sequence[str] = DEFAULT_PROCESS_TYPES,
                        seasonal: str | Iterable[str] = DEFAULT_SEASONAL_WORDS, models: str | None = None) -> DataFrame:
    """Every class probability of every line scored by a multi-class model."""
    s = _scored(spark, base_dir, process_types, seasonal, models=models).filter(F.col("type") == "trained")
    return s.select("line_id", F.explode("probabilities").alias("p")).select(
        "line_id", "p.class", "p.probability")


def influence_words(spark: SparkSession, base_dir: str,
                    process_types: Sequence[str] = DEFAULT_PROCESS_TYPES,
                    seasonal: str | Iterable[str] = DEFAULT_SEASONAL_WORDS, models: str | None = None) -> DataFrame:
    """Known words of each line (first 10 in code-point order) shown with its prediction."""
    s = _scored(spark, base_dir, process_types, seasonal, with_influence=True, models=models)
    words = F.coalesce(F.col("influence"), F.array().cast("array<string>"))
    return s.select("line_id", F.array_join(words, ", ").alias("influence"), F.size(words).alias("n_words"))


def key_coverage(spark: SparkSession, base_dir: str,
                 process_types: Sequence[str] = DEFAULT_PROCESS_TYPES,
                 seasonal: str | Iterable[str] = DEFAULT_SEASONAL_WORDS) -> DataFrame:
    """Per market: lines under a trained model, a single-class model, or none."""
    run = TrainingRun(spark, base_dir, process_types, seasonal, materialise=False)
    lines = keyed_lines(read_table(spark, base_dir, "journal_lines").select("line_id", "market", "gl_account"),
                        read_table(spark, base_dir, "account_map"), process_types)
    typed = lines.join(run.types.select(*GROUP, "type"), GROUP, "left")
    return typed.groupBy("market").agg(
        F.count("*").alias("n_lines"),
        F.count(F.when(F.col("type") == "trained", 1)).alias("n_trained"),
        F.count(F.when(F.col("type") == "single_class", 1)).alias("n_single"),
        F.count(F.when(F.col("type").isNull() | ~F.col("type").isin("trained", "single_class"), 1)).alias("n_none"))


def probability_text(probabilities) -> F.Column:
    """'class:p | class:p' with classes ascending and p rounded to 4 places."""
    return F.array_join(F.transform(probabilities, lambda p: F.concat(
        p["class"], F.lit(":"), F.regexp_replace(p["probability"].cast("decimal(5,4)").cast("string"), r"(\.[0-9]+?)0+$", "$1"))),
        " | ")


SCORE_INPUT_COLUMNS = ["line_id", "market", "mtd_period", "document_number", "gltb_source", "segment",
                       "posting_date", "gl_account", "partner_entity", "posting_item", "journal_text",
                       "operating_location", "ledger", "cost_center", "profit_center", "amount_base",
                       "amount_transaction", "transaction_currency", "entity_bu", "source_document_no", "extracted_at"]

SCORED_COLUMNS = ["line_id", "market", "mtd_period", "document_number", "gltb_source", "segment", "posting_date",
                  "gl_account", "partner_entity", "posting_item", "journal_text", "operating_location", "ledger",
                  "cost_center", "profit_center", "amount", "amount_transaction", "transaction_currency",
                  "entity_bu", "source_document_no", "expense_type", "processed_text", "key", "prediction",
                  "confidence", "influence_parameter", "class_probabilities", "netoff", "threshold",
                  "oper_unit_split", "rule"]


def score_journal(spark: SparkSession, base_dir: str,
                  process_types: Sequence[str] = DEFAULT_PROCESS_TYPES,
                  seasonal: str | Iterable[str] = DEFAULT_SEASONAL_WORDS, models: str | None = None) -> DataFrame:
    """The scored output table: prediction plus net-off, threshold, unit split and overwrite rules.

    Lines of unmapped accounts are dropped first (semi join).  The model's
    prediction is replaced by the first applying overwrite rule (1-3), or by
    rule 4 when the threshold flag is 'Yes', the model says 'Non-deductible'
    and the text has a keyword of the second list.  A rule hit sets
    confidence 1, class probabilities 'N/A' and the rule's reason as the
    influence text.  ``models`` may name a ``training.run_training`` folder.
    """
    return scored_lines(spark, base_dir, process_types, seasonal, models).select(*SCORED_COLUMNS)


def expense_types_by_id(lines: DataFrame, amap: DataFrame, process_types: Sequence[str] | DataFrame, partitions: int) -> DataFrame:
    """``line_id, expense_type``, once each and partitioned by line_id.

    One account can have a large share of all lines, so only short rows are moved to meet the mapping.
    """
    types = with_first_wins(lines.select("line_id", "market", "gl_account"), amap, process_types)
    return types.select("line_id", "expense_type").repartition(partitions, "line_id").distinct()


def prepared_lines(spark: SparkSession, base_dir: str, process_types: Sequence[str]) -> DataFrame:
    """The journal lines of a data folder, prepared by :func:`prepare`."""
    lines, amap, cfg = (read_table(spark, base_dir, t) for t in ("journal_lines", "account_map", "run_config"))
    return prepare(lines, amap, cfg, process_types)


def prepare(lines: DataFrame, amap: DataFrame, cfg: DataFrame, process_types: Sequence[str]) -> DataFrame:
    """Mapped lines with their market's settings, expense type and key, written once for the model and the finance rules.

    Whole lines are shuffled once, by their id.  All else that is found out
    about a line comes from a few of its columns and is joined by that id.
    """
    # With a given number, Spark doesn't merge partitions; large ones of whole lines would not fit in a task's memory.
    partitions = partitions_for(lines)
    accounts = mapped_only(lines.select("line_id", "market", "gl_account"), amap, process_types)
    types = expense_types_by_id(accounts, amap, process_types, partitions)
    by_id = lines.select(SCORE_INPUT_COLUMNS).repartition(partitions, "line_id")
    prepared = N.with_settings(by_id, cfg, process_types, SCORE_INPUT_COLUMNS)
    # The types of a partition's lines are few and short, so they are hashed and whole lines aren't sorted.
    prepared = prepared.join(types.hint("shuffle_hash"), "line_id").withColumn("key", F.col("expense_type"))
    return cut_lineage_by(prepared, "line_id", "scoring-input", partitions)


def apply_finance_rules(prepared: DataFrame, scores: DataFrame) -> DataFrame:
    """Prepared lines with net-off, threshold and ``rule``, the overwrite rule that replaces the model's prediction."""
    groups = cut_lineage(N.rule_groups(prepared), "rule-groups")
    # Either flag is found by groups of its own, to which only what it needs is moved.
    netoff = N.netoff_flags(None, None, (), prepared=groups.select("line_id", "market", "netoff_of", "netoff_values")).select("line_id", "netoff")
    threshold = N.threshold_flags(groups.drop("netoff_of", "netoff_values")).select("line_id", "threshold")
    # What is joined is short, so it is hashed: whole lines aren't sorted, and nothing per line is sent through the driver.
    scored = prepared
    for found in (netoff, threshold, scores):
        scored = scored.join(found.hint("shuffle_hash"), "line_id")
    first = R.rule_number()
    rule4 = R.rule4_ready(F.col("threshold")) & (F.col("prediction") == "Non-deductible")
    imposed = F.coalesce(R.rule_prediction(F.col("rule")), F.when(F.col("rule") == 4, F.col("OW_OUTPUT_FM_TEXT_CHATFIELD_COL_CND_TH_AMT")))
    return (scored.withColumn("rule", F.when(first.isNotNull(), first).when(rule4, F.lit(4)))
            .withColumn("prediction", F.when(F.col("rule").isNotNull(), imposed).otherwise(F.col("prediction"))))


def scored_lines(spark: SparkSession, base_dir: str, process_types: Sequence[str], seasonal: str | Iterable[str],
                 models: str | None = None, prepared: DataFrame | None = None) -> DataFrame:
    """``score_journal`` with further columns, such as when each line was extracted.

    ``prepared`` may pass the result of :func:`prepared_lines`.
    """
    run = stored_or_new_models(spark, base_dir, process_types, seasonal, models)
    prepared = prepared_lines(spark, base_dir, process_types) if prepared is None else prepared
    out = apply_finance_rules(prepared, score_lines(prepared, run, own_ids=True).drop(*GROUP))
    hit = F.col("rule").isNotNull()
    reasons = F.create_map(*[x for k, v in RULE_REASONS.items() for x in (F.lit(k), F.lit(v))])
    out = (out
           .withColumn("confidence", F.when(hit, F.lit(1.0)).otherwise(F.col("confidence")))
           .withColumn("class_probabilities", F.when(hit, F.lit("N/A"))
                       .otherwise(F.coalesce(probability_text(F.col("probabilities")), F.lit(""))))
           .withColumn("influence_parameter", F.when(hit, reasons[F.col("rule")])
                       .otherwise(F.array_join(F.coalesce(F.col("influence"), F.array().cast("array<string>")), ", ")))
           .withColumn("processed_text", clean_text("journal_text", run.words))
           .withColumn("oper_unit_split", R.oper_unit_split("operating_location")))
    return out


# Scored-output columns under the names downstream finance tools expect
# (output name <- column of score_journal).
EXPORT_NAMES = [
    ("MTDPeriod", "mtd_period"), ("DocumentNumber", "document_number"), ("GLTBSource", "gltb_source"),
    ("Segment", "segment"), ("PostingDate", "posting_date"), ("GLAccount", "gl_account"),
    ("PartnerEntity", "partner_entity"), ("PostingItem", "posting_item"), ("TEXT(S4Journal)", "journal_text"),
    ("OperatingLocation", "operating_location"), ("Ledger", "ledger"), ("CostCenter", "cost_center"),
    ("ProfitCenter", "profit_center"), ("Amount(Base)", "amount"), ("Amount(Transaction)", "amount_transaction"),
    ("TransactionCurrency", "transaction_currency"), ("Entity/BU", "entity_bu"),
    ("SourceDocumentNo", "source_document_no"), ("ExpenseType", "expense_type"), ("ProcessedText", "processed_text"),
    ("key", "key"), ("Prediction", "prediction"), ("Confidence", "confidence"),
    ("InfluenceParameter", "influence_parameter"), ("ClassProbabilities", "class_probabilities"),
    ("NetOff", "netoff"), ("ThresholdAmountReached", "threshold"), ("OperUnitSplit", "oper_unit_split"),
]


def export_projection(scored: DataFrame) -> DataFrame:
    """The 28 scored-output columns, in order, under their export names."""
    return scored.select(*[F.col(src).alias(name) for name, src in EXPORT_NAMES])


def scored_projection(spark: SparkSession, base_dir: str,
                      process_types: Sequence[str] = DEFAULT_PROCESS_TYPES,
                      seasonal: str | Iterable[str] = DEFAULT_SEASONAL_WORDS, models: str | None = None) -> DataFrame:
    """The scored output table in export form (28 named columns)."""
    return export_projection(score_journal(spark, base_dir, process_types, seasonal, models))


def load_registry(spark: SparkSession, training_dir: str, market: str) -> DataFrame:
    """The registry row of one market from a training output folder; an error when absent."""
    if not market:
        raise ValueError("a market is required to load its model registry")
    row = spark.read.parquet(f"{training_dir}/registry").filter(F.col("market") == market)
    if row.limit(1).count() == 0:
        raise LookupError(f"no trained models registered for market {market!r}")
    return row
