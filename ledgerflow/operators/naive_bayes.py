"""Multinomial naive Bayes on tf-idf weights, fitted and applied relationally.

Fit, per (market, key): n_c rows of class c, log_prior(c) = ln(n_c / n);
weight_sum(c, t) = sum of tf-idf weights of term t over rows of class c;
log_prob(c, t) = ln(weight_sum + 1) - ln(S_c + V) with S_c the class's total
weight and V the key's vocabulary size (Laplace smoothing, alpha = 1).

The class set of every key is a subset of the tax categories allowed in its
market, a short list, so per-class values are kept as one column per class.
That turns "sum over terms, for every class" into a single grouped
aggregate per line instead of a join of every term with every class:

    score(c) = log_prior(c) + (1 / ||raw||) * sum_t raw_t * log_prob(c, t)

with raw_t = tf * idf over the line's terms known to the key.  A line with
no known term gets the priors.  Probabilities are the soft-max of the scores.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.defaults import BASE_CLASSES, EXTRA_CLASSES
from ledgerflow.functions.text import tokens
from ledgerflow.operators.terms import beside_terms, word_counts

GROUP = ["market", "key"]


def _class_universe() -> list[str]:
    out = list(BASE_CLASSES)
    for extra in EXTRA_CLASSES.values():
        out += [c for c in extra if c not in out]
    return out


ALL_CLASSES = _class_universe()


def found_classes(rows: DataFrame) -> list[str]:
    """The distinct values of ``class``: the usual tax categories first, others by name.

    Without any rows these are the usual ones, so that model tables keep their columns.
    """
    found = {r["class"] for r in rows.select("class").distinct().collect()} - {None}
    return [c for c in ALL_CLASSES if c in found] + sorted(found - set(ALL_CLASSES)) or ALL_CLASSES


@dataclass
class NaiveBayesModel:
    """Model tables.

    ``terms``: (market, key, term, df, idf, ws_i, lp_i) per vocabulary term,
    where i indexes ``classes``; lp_i is null for classes the key lacks.
    ``keys``: (market, key, n, vocab_size, n_i, total_i, prior_i) per key.
    """

    terms: DataFrame
    keys: DataFrame
    classes: list[str]


def _i(name: str, i: int) -> str:
    return f"{name}_{i}"


def by_term(terms: DataFrame) -> DataFrame:
    """``terms``, one row for each term, to be joined within tasks.

    Texts hold numbers, so vocabularies grow with the data.  Their files are
    small for what they hold, and by that size Spark would send them whole through the driver.
    """
    return terms.hint("shuffle_hash")


def _identity(df: DataFrame) -> DataFrame:
    return df


def fit(rows: DataFrame, id_col: str, seasonal: Iterable[str],
        classes: Sequence[str] | None = None,
        keep: Callable[[DataFrame], DataFrame] = _identity) -> NaiveBayesModel:
    """Fit one model per (market, key) of ``rows`` (market, key, id, class, journal_text).

    ``classes`` defaults to those that the rows hold; they have passed the
    filter on each market's allowed categories, so they are few.

    ``keep`` may materialise the word counts and the per-term table (for
    example by writing them); what is derived from them then doesn't count
    words again.
    """
    seasonal = list(seasonal)
    classes = found_classes(rows) if classes is None else list(classes)
    base = rows.select(*GROUP, id_col, "class", "journal_text")
    counts = keep(base.select(*GROUP, id_col, "class", F.explode(tokens("journal_text", seasonal)).alias("term"))
                  .groupBy(*GROUP, id_col, "class", "term").agg(F.count("*").cast("int").alias("tf")))

    per_class = base.groupBy(*GROUP).agg(
        F.count("*").alias("n"),
        *[F.count(F.when(F.col("class") == c, 1)).alias(_i("n", i)) for i, c in enumerate(classes)])

    df = counts.groupBy(*GROUP, "term").agg(F.count("*").alias("df"))
    vocab = (df.join(per_class.select(*GROUP, "n"), GROUP)
             .withColumn("idf", F.log((1 + F.col("n")) / (1 + F.col("df"))) + 1).drop("n"))

    raw = F.col("tf") * F.col("idf")
    weighted = (counts.join(by_term(vocab.select(*GROUP, "term", "idf")), [*GROUP, "term"])
                .withColumn("raw", raw)
                .withColumn("weight", F.col("raw") / F.sqrt(F.sum(F.col("raw") * F.col("raw"))
                                                           .over(Window.partitionBy(*GROUP, id_col)))))
    term_sums = weighted.groupBy(*GROUP, "term").agg(
        F.first("idf").alias("idf"),
        *[F.coalesce(F.sum(F.when(F.col("class") == c, F.col("weight"))), F.lit(0.0)).alias(_i("ws", i))
          for i, c in enumerate(classes)])
    term_sums = keep(term_sums.join(by_term(df), [*GROUP, "term"]))

    totals = term_sums.groupBy(*GROUP).agg(
        F.count("*").alias("vocab_size"), *[F.sum(_i("ws", i)).alias(_i("total", i)) for i in range(len(classes))])
    keys = per_class.join(totals, GROUP, "left").fillna(0, subset=["vocab_size"])
    for i in range(len(classes)):
        present = F.col(_i("n", i)) > 0
        keys = keys.withColumn(_i("prior", i), F.when(present, F.log(F.col(_i("n", i)) / F.col("n"))))
        keys = keys.withColumn(_i("norm", i), F.when(
            present, F.log(F.coalesce(F.col(_i("total", i)), F.lit(0.0)) + F.col("vocab_size"))))
    keys = keep(keys)

    # One row per key: joining it to the vocabulary is a broadcast of the key table.
    terms = term_sums.join(keys.select(*GROUP, *[_i("norm", i) for i in range(len(classes))]), GROUP)
    for i in range(len(classes)):
        terms = terms.withColumn(_i("lp", i), F.log(F.col(_i("ws", i)) + 1) - F.col(_i("norm", i)))
    terms = terms.drop(*[_i("norm", i) for i in range(len(classes))])
    return NaiveBayesModel(terms=terms, keys=keys, classes=classes)


def term_stats(model: NaiveBayesModel) -> DataFrame:
    """Long form: (market, key, class, term, weight_sum, log_prob, log_prior)."""
    k = model.keys.select(*GROUP, *[_i("prior", i) for i in range(len(model.classes))])
    t = model.terms.join(k, GROUP)
    entries = F.array(*[F.struct(F.lit(c).alias("class"), F.col(_i("ws", i)).alias("weight_sum"),
                                 F.col(_i("lp", i)).alias("log_prob"), F.col(_i("prior", i)).alias("log_prior"))
                        for i, c in enumerate(model.classes)])
    return (t.select(*GROUP, "term", F.explode(entries).alias("e"))
            .filter(F.col("e.log_prior").isNotNull())
            .select(*GROUP, "e.class", "term", "e.weight_sum", "e.log_prob", "e.log_prior"))


def _weights(model: NaiveBayesModel) -> DataFrame:
    return model.terms.select(*GROUP, "term", "df", "idf", *[_i("lp", i) for i in range(len(model.classes))])


def _sums(words: DataFrame, by: Sequence[str], n_cls: int, with_influence: bool) -> DataFrame:
    """What the score of a text needs of its words: ``_sq``, ``_a_i`` for each class, and the known words, sorted."""
    raw = F.coalesce(F.col("tf") * F.col("idf"), F.lit(0.0))
    known = (F.array_sort(F.collect_set(F.when(F.col("idf").isNotNull(), F.col("term")))) if with_influence
             else F.array().cast("array<string>"))
    return words.groupBy(*by).agg(
        F.sum(raw * raw).alias("_sq"),
        *[F.sum(raw * F.coalesce(F.col(_i("lp", i)), F.lit(0.0))).alias(_i("_a", i)) for i in range(n_cls)],
        known.alias("_known"))


def _sums_by_id(rows: DataFrame, model: NaiveBayesModel, id_col: str, seasonal: list[str], with_influence: bool) -> DataFrame:
    """``rows``, no two of one id, with the sums of their words; zeros where no word is known."""
    n_cls = len(model.classes)
    texts = rows.join(model.keys.select(*GROUP), GROUP, "left_semi").select(*GROUP, id_col, tokens("journal_text", seasonal).alias("_words"))
    counts = texts.select(*GROUP, id_col, F.explode(word_counts("_words")).alias("_w")).select(*GROUP, id_col, "_w.*")
    columns = ["_sq", *(_i("_a", i) for i in range(n_cls)), "_known"]
    for k, words in enumerate(beside_terms(counts, _weights(model), [*GROUP, "term"])):
        sums = _sums(words, [id_col], n_cls, with_influence).withColumnsRenamed({c: f"{c}_of_{k}" for c in columns})
        rows = rows.join(sums.hint("shuffle_hash"), id_col, "left")

    def both(column: str, none: Column) -> list[Column]:
        return [F.coalesce(f"{column}_of_{k}", none) for k in range(2)]
    totals = {c: sum(both(c, F.lit(0.0)), F.lit(0.0)) for c in columns[:-1]}
    known = F.array_sort(F.concat(*both("_known", F.array().cast("array<string>"))))
    return rows.withColumns(totals | {"_known": known}).drop(*(f"{c}_of_{k}" for c in columns for k in range(2)))


def score(rows: DataFrame, model: NaiveBayesModel, id_col: str, seasonal: Iterable[str],
          max_influence: int = 10, with_influence: bool = True, carry: Sequence[str] = (), own_ids: bool = False) -> DataFrame:
    """Class probabilities of each row (market, key, id, journal_text) under its key's model.

    Returns (market, key, id, *carry, probabilities array<struct<class,
    probability>> sorted by class, prediction, confidence, influence words)
    for every input row, in one grouped aggregate per row; rows whose key
    has no model get null probabilities, prediction and confidence and are
    not tokenised.  ``carry`` names short columns passed through.
    Influence words need a set aggregate per row, so callers that do not
    show them pass ``with_influence=False``.  ``own_ids`` says that no two
    rows share an id.  Words are then counted within their row and common
    terms are brought to them, so rows that are partitioned by id stay where
    they are and only their rare words are moved.
    """
    seasonal = list(seasonal)
    carry = list(carry)
    n_cls = len(model.classes)
    if own_ids:
        agg = _sums_by_id(rows.select(*GROUP, id_col, "journal_text", *carry), model, id_col, seasonal, with_influence).drop("journal_text")
    else:
        # One row per key: small, joined by broadcast when Spark measures it small.
        modelled = model.keys.select(*GROUP).withColumn("_modelled", F.lit(True))
        flagged = rows.select(*GROUP, id_col, "journal_text", *carry).join(modelled, GROUP, "left")
        words = F.when(F.col("_modelled"), tokens("journal_text", seasonal))
        counts = (flagged.select(*GROUP, id_col, *carry, F.explode_outer(words).alias("term"))
                  .groupBy(*GROUP, id_col, *carry, "term").agg(F.count("*").alias("tf")))
        agg = _sums(counts.join(by_term(_weights(model)), [*GROUP, "term"], "left"), [*GROUP, id_col, *carry], n_cls, with_influence)
    priors = model.keys.select(*GROUP, *[_i("prior", i) for i in range(n_cls)])
    s = agg.join(priors, GROUP, "left")
    inv_norm = F.when(F.col("_sq") > 0, 1 / F.sqrt(F.col("_sq"))).otherwise(F.lit(0.0))
    scores = F.array(*[F.struct(F.lit(c).alias("class"),
                                (F.col(_i("prior", i)) + F.col(_i("_a", i)) * inv_norm).alias("score"))
                       for i, c in enumerate(model.classes)])
    s = s.withColumn("_s", F.filter(scores, lambda x: x["score"].isNotNull()))
    s = s.withColumn("_m", F.array_max(F.transform("_s", lambda x: x["score"])))
    s = s.withColumn("_e", F.transform("_s", lambda x: F.struct(x["class"].alias("class"),
                                                                F.exp(x["score"] - F.col("_m")).alias("e"))))
    s = s.withColumn("_z", F.aggregate("_e", F.lit(0.0), lambda acc, x: acc + x["e"]))
    probs = F.array_sort(F.transform("_e", lambda x: F.struct(x["class"].alias("class"),
                                                              (x["e"] / F.col("_z")).alias("probability"))))
    s = s.withColumn("probabilities", F.when(F.size("_s") > 0, probs))
    best = F.array_sort("probabilities", _by_probability_then_class)[0]
    return s.select(*GROUP, id_col, *carry, "probabilities",
                    best["class"].alias("prediction"), best["probability"].alias("confidence"),
                    F.slice("_known", 1, max_influence).alias("influence"))


def _by_probability_then_class(a: Column, b: Column) -> Column:
    return (F.when(a["probability"] > b["probability"], -1)
            .when(a["probability"] < b["probability"], 1)
            .when(a["class"] < b["class"], -1)
            .when(a["class"] > b["class"], 1).otherwise(0))
