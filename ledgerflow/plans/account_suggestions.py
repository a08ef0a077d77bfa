"""Expense types for accounts that the mapping leaves without one, judged from the texts of their lines."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.defaults import DEFAULT_PROCESS_TYPES
from ledgerflow.functions.scalars import is_blank, strip_ws
from ledgerflow.functions.text import DEFAULT_SEASONAL_WORDS, seasonal_words, tokens
from ledgerflow.operators.many_classes import fit, predict
from ledgerflow.operators.mapping import with_first_wins
from ledgerflow.operators.merge import short_key
from ledgerflow.runtime import cut_lineage, cut_lineage_by, partitions_for
from ledgerflow.sources.tables import lines_once, read_table, training_once


def suggest_account_mapping(spark: SparkSession, base_dir: str, process_types: Sequence[str] = DEFAULT_PROCESS_TYPES,
                            seasonal: str | Iterable[str] = DEFAULT_SEASONAL_WORDS) -> DataFrame:
    """One row per unmapped account: its lines, the suggested expense type, and the lines that vote for it.

    A model per market learns expense types from the texts of all training
    lines of mapped accounts, labelled or not.  Each line of an unmapped
    account votes for the type its text suggests, if the model knows a word
    of it.  Without votes there is no suggestion.
    """
    words = tokens("journal_text", seasonal_words(seasonal))
    amap = read_table(spark, base_dir, "account_map")
    training = training_once(read_table(spark, base_dir, "journal_training").select("row_id", "market", "gl_account", "journal_text"))
    known = with_first_wins(training, amap, process_types).where(~is_blank("expense_type"))
    model = fit(known.select("market", F.col("row_id").alias("id"), strip_ws("expense_type").alias("class"), words.alias("tokens")),
                "market", lambda df: cut_lineage(df, "expense-type-model"))

    lines = read_table(spark, base_dir, "journal_lines").select("line_id", "market", "gl_account", "journal_text")
    # Accounts are looked up once each, so that lines of mapped accounts are left out before any texts are compared.
    accounts = lines.select("market", "gl_account").where("gl_account is not null").distinct()
    unmapped = with_first_wins(accounts, amap, process_types).where(is_blank("expense_type")).select("market", "gl_account")
    open_lines = lines_once(lines.join(cut_lineage(unmapped, "unmapped-accounts"), ["market", "gl_account"], "left_semi"))
    # Many lines share a text, so lines are counted by their words and each text is judged once.
    # A digest stands for the text beside each of its words.
    counted = open_lines.groupBy("market", "gl_account", F.array_join(words, " ").alias("text")).agg(F.count("*").alias("n"))
    texts = cut_lineage_by(counted.withColumn("id", short_key(["market", "text"])), "id", "open-texts", partitions_for(lines))
    judged = predict(texts.select("market", "id", "text").distinct().select("market", "id", F.split("text", " ").alias("tokens")), model)
    votes = (texts.join(judged.drop("market").hint("shuffle_hash"), "id", "left").groupBy("market", "gl_account", "prediction").agg(F.sum("n").alias("n")))
    best = F.min(F.when(F.col("prediction").isNotNull(), F.struct((-F.col("n")).alias("n"), "prediction")))
    return votes.groupBy("market", "gl_account").agg(F.sum("n").alias("n_lines"), best.alias("best")).select(
        "market", "gl_account", "n_lines", F.col("best.prediction").alias("suggestion"), F.coalesce(-F.col("best.n"), F.lit(0)).alias("n_votes"))
