"""Net-off and threshold flags over configured line groups.

Each market configures which line columns form a group (for example
account, operating location, profit centre and text).  The configuration is
joined to the lines as one small settings row per market, and each line gets
a short id of its group, made from the configured column values, so every
market is handled by one static plan.

Group totals are a grouped aggregate (partial sums before the shuffle) joined
back to the lines, never a window over the group: one group can hold a large
share of all lines (the configured columns include free text, and blank text
is common), and a window would put that whole group into one task.  The
join back is an equi-join that AQE splits when one group is hot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.scalars import comma_list, parse_amount, strip_ws
from ledgerflow.operators.config import CONFIG_COLUMN_NAMES, DEFAULT_THRESHOLD_AMOUNT, market_settings
from ledgerflow.sources.tables import lines_once


# Configured name of the amounts in transaction currency, which a market may sum instead of base amounts.
TRANSACTION_AMOUNT = "Amount(Transaction)"


def group_values(names: Column) -> Column:
    """Array of the line's values for configured column names.

    Unknown names give a null element; an unset or empty list gives null.
    """
    def value(n: Column) -> Column:
        expr = F.lit(None).cast("string")
        for conf_name, col in {**CONFIG_COLUMN_NAMES, TRANSACTION_AMOUNT: "amount_transaction", "TransactionCurrency": "transaction_currency"}.items():
            # Amounts group by their value: 100 and 100.00 are the same, unreadable ones are missing.
            own = parse_amount(col).cast("string") if col.startswith("amount") else F.col(col)
            expr = F.when(n == conf_name, own).otherwise(expr)
        return expr
    listed = comma_list(names)
    return F.when(names.isNotNull() & (F.size(listed) > 0), F.transform(listed, value))


def group_id(names: Column) -> Column:
    """The line's group by the configured column names in 16 bytes; null unless it has a value for each name.

    Groups contain free text.  Half a SHA-256 digest of all values and their
    lengths stands for them, so that joins and aggregates move short rows.
    """
    values = group_values(names)
    text = F.array_join(F.transform(values, lambda x: F.concat(F.length(x).cast("string"), F.lit(":"), x)), "")
    complete = values.isNotNull() & F.forall(values, lambda x: x.isNotNull())
    return F.when(complete, F.substring(F.unhex(F.sha2(text, 256)), 1, 16))


# Line columns the group rules and overwrite rules read.
RULE_COLUMNS = ["line_id", "market", "mtd_period", "gl_account", "operating_location", "profit_center",
                "journal_text", "amount_base", "amount_transaction", "transaction_currency", "gltb_source", "segment"]


def with_settings(lines: DataFrame, cfg: DataFrame, process_types: Sequence[str],
                  columns: Sequence[str] | None = RULE_COLUMNS) -> DataFrame:
    """Lines once per line_id (``columns`` only) with a parsed ``amount``, their market's settings and the amounts these sum.

    The settings table has one row per configured market (bounded by the
    configuration table), so it is broadcast.
    """
    settings = market_settings(cfg, process_types)
    base = lines_once(lines, columns).withColumn("amount", parse_amount("amount_base"))
    return with_configured_amounts(base.join(F.broadcast(settings), base["market"] == settings["_cfg_market"], "left")
                                   .drop("_cfg_market"))


def with_configured_amounts(rows: DataFrame) -> DataFrame:
    """Add ``netoff_of`` and ``threshold_of``, the amounts that AMOUNT_COL and THRESHOLD_SUMBY name; base amounts by default."""
    def named(setting: str) -> Column:
        return F.when(strip_ws(setting) == TRANSACTION_AMOUNT, parse_amount("amount_transaction")).otherwise(F.col("amount"))
    return rows.withColumns({"netoff_of": named("AMOUNT_COL"), "threshold_of": named("THRESHOLD_SUMBY")})


def with_groups(rows: DataFrame) -> DataFrame:
    """Add ``netoff_values`` and ``threshold_values``, the line's groups by its settings, unless ``rows`` have them."""
    ids = {"netoff_values": "NET_OFF_GROUPBY", "threshold_values": "THRESHOLD_GROUPBY"}
    return rows.withColumns({c: group_id(F.col(setting)) for c, setting in ids.items() if c not in rows.columns and setting in rows.columns})


def rule_groups(prepared: DataFrame) -> DataFrame:
    """What net-off and threshold need of rows from :func:`with_settings`: a few numbers and the groups of each line."""
    return with_groups(prepared).select("line_id", "market", "netoff_of", "threshold_of", "THRESHOLD_AMOUNT",
                                        "netoff_values", "threshold_values")


def _group_totals(rows: DataFrame, group_col: str, amount: str) -> DataFrame:
    """Sum of non-null amounts (0 when all null) per (market, complete group)."""
    totals = (rows.filter(F.col(group_col).isNotNull())
              .groupBy(F.col("market").alias("_t_market"), F.col(group_col).alias("_t_group"))
              .agg(F.coalesce(F.sum(amount), F.lit(0)).alias(f"{group_col}_sum")))
    return totals


def with_group_sum(rows: DataFrame, group_col: str, amount: str) -> DataFrame:
    """Add ``<group_col>_sum``: the group's total of ``amount`` for complete groups, else null."""
    totals = _group_totals(rows, group_col, amount)
    j = rows.join(totals, (rows["market"] == totals["_t_market"]) & (rows[group_col] == totals["_t_group"]), "left")
    return j.drop("_t_market", "_t_group")


def netoff_group_flags(lines: DataFrame, cfg: DataFrame, process_types: Sequence[str],
                       prepared: DataFrame | None = None) -> DataFrame:
    """Lines with ``netoff_group`` ('Yes' when the complete group sums to zero) and helpers.

    ``prepared`` may pass rows already produced by :func:`with_settings`.
    """
    rows = prepared if prepared is not None else with_settings(lines, cfg, process_types)
    rows = with_group_sum(with_groups(rows), "netoff_values", "netoff_of")
    flag = F.col("netoff_values").isNotNull() & (F.col("netoff_values_sum") == 0)
    return rows.withColumn("netoff_group", F.when(flag, "Yes").otherwise("No"))


# Line ids in one range; a range of a pair set is the most that one task ranks.
PAIR_RANGE = 2**20


def _with_pair_set(rows: DataFrame) -> DataFrame:
    """Add ``_set``, ``_neg`` and ``_range``.

    The set is a digest of market, group and absolute amount, so that joins
    and windows move and compare 16 bytes.  A line that cannot pair has a set of its own.
    """
    can_pair = F.col("market").isNotNull() & F.col("netoff_values").isNotNull() & F.col("netoff_of").isNotNull()
    pair = F.concat(F.hex("netoff_values"), F.abs("netoff_of").cast("string"), F.lit(":"), F.col("market"))
    of = F.when(can_pair, pair).otherwise(F.concat(F.lit("line "), F.col("line_id").cast("string")))
    return rows.withColumns({
        "_set": F.substring(F.unhex(F.sha2(of, 256)), 1, 16), "_neg": F.coalesce(F.col("netoff_of") < 0, F.lit(False)),
        "_range": F.coalesce(F.floor(F.col("line_id") / PAIR_RANGE), F.lit(-2**62))})


def _pairs_by_range(rows: DataFrame) -> DataFrame:
    """Per pair set with both signs and range of line ids: lines of each sign, and how many of them pair up."""
    keys = ["_set"]
    sizes = rows.where(F.col("netoff_values").isNotNull() & F.col("netoff_of").isNotNull()).groupBy(*keys, "_range").agg(
        F.count(F.when(~F.col("_neg"), 1)).alias("_pos_n"), F.count(F.when(F.col("_neg"), 1)).alias("_neg_n"))
    whole = Window.partitionBy(*keys)
    before = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("_pairs", F.least(F.sum("_pos_n").over(whole), F.sum("_neg_n").over(whole)))
    for n in ("_pos_n", "_neg_n"):
        open_pairs = F.col("_pairs") - F.coalesce(F.sum(n).over(before), F.lit(0))
        sizes = sizes.withColumn(f"{n}_take", F.greatest(F.lit(0), F.least(F.col(n), open_pairs)))
    return sizes.where("_pairs > 0").drop("_pairs")


def netoff_flags(lines: DataFrame, cfg: DataFrame, process_types: Sequence[str],
                 prepared: DataFrame | None = None) -> DataFrame:
    """Final ``netoff``: zero-sum groups, then offsetting pairs within the other lines.

    Candidates for pairing are 'No' lines with a complete group and an
    amount.  Within (market, group, |amount|) the first n positives and the
    first n negatives by line_id pair up, n = min(#positives, #negatives);
    zero counts as positive.  Such a set can hold a large share of all lines,
    so counts per range of line ids tell how many lines of each range pair
    up, and lines are ranked within their range only.
    """
    prepared = prepared if prepared is not None else with_settings(lines, cfg, process_types)
    keys = ["_set", "_range"]
    prepared = with_groups(prepared)
    taken = _pairs_by_range(_with_pair_set(prepared))
    taken = taken.withColumnsRenamed({k: f"_t{k}" for k in keys})
    rows = _with_pair_set(netoff_group_flags(lines, cfg, process_types, prepared))
    rows = rows.join(taken, [F.col(k) == F.col(f"_t{k}") for k in keys], "left")
    rank = F.row_number().over(Window.partitionBy(*keys, "_neg").orderBy("line_id"))
    paired = F.coalesce(rank <= F.when(F.col("_neg"), F.col("_neg_n_take")).otherwise(F.col("_pos_n_take")), F.lit(False))
    netoff = F.when((F.col("netoff_group") == "Yes") | paired, "Yes").otherwise("No")
    return rows.withColumn("netoff", netoff).drop("_set", "_neg", "_range", *taken.columns)


def threshold_flags(rows: DataFrame) -> DataFrame:
    """Add ``threshold``: 'Yes' when |group total| is strictly below the market's limit.

    ``rows`` come from :func:`with_settings`.  A market without a configured
    limit uses the default; an unreadable limit never gives 'Yes'.
    """
    rows = with_group_sum(with_groups(rows), "threshold_values", "threshold_of")
    limit_text = strip_ws(F.col("THRESHOLD_AMOUNT"))
    limit = F.when(F.col("THRESHOLD_AMOUNT").isNull(), F.lit(DEFAULT_THRESHOLD_AMOUNT).cast("decimal(38,6)")) \
        .otherwise(limit_text.try_cast("decimal(38,6)"))
    below = F.col("threshold_values").isNotNull() & (F.abs(F.col("threshold_values_sum")) < limit)
    return rows.withColumn("threshold", F.when(below, "Yes").otherwise("No"))


def summarize_netoff(flags: DataFrame) -> DataFrame:
    """Per (market, mtd_period): lines, netted lines and amounts, open amounts, null amounts."""
    yes = F.col("netoff") == "Yes"
    return flags.groupBy("market", "mtd_period").agg(
        F.count("*").alias("n_lines"),
        F.count(F.when(yes, 1)).alias("n_netoff"),
        F.coalesce(F.sum(F.when(yes, F.col("amount"))), F.lit(0)).cast("decimal(28,2)").alias("netoff_amount"),
        F.coalesce(F.sum(F.when(~yes, F.col("amount"))), F.lit(0)).cast("decimal(28,2)").alias("open_amount"),
        F.count(F.when(F.col("amount").isNull(), 1)).alias("n_null_amount"))


def heavy_groups(rows: DataFrame, k: int = 10, buckets: int = 64) -> DataFrame:
    """The k largest net-off groups of each market (null is an ordinary group value).

    Two-level top-k: groups are ranked inside (market, hash bucket) first and
    only the k best of each bucket reach the per-market ranking, so no task
    ever holds all groups of a market.
    """
    g = (rows.withColumn("group_values", group_values(F.col("NET_OFF_GROUPBY")))
         .filter(F.col("group_values").isNotNull())
         .groupBy("market", "group_values")
         .agg(F.count("*").alias("n_lines"),
              F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)").alias("total_amount")))
    order = [F.desc("n_lines"), F.asc_nulls_first("group_values")]
    bucket = F.pmod(F.xxhash64("group_values"), F.lit(buckets))
    local = (g.withColumn("_b", bucket)
             .withColumn("_r", F.row_number().over(Window.partitionBy("market", "_b").orderBy(*order)))
             .filter(F.col("_r") <= k))
    ranked = local.withColumn("rank", F.row_number().over(Window.partitionBy("market").orderBy(*order)))
    return ranked.filter(F.col("rank") <= k).select("market", "rank", "group_values", "n_lines", "total_amount")
