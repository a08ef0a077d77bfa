"""Judge URLs by ordered host and path rules and by a list of unwanted URLs.

Most URLs are not on the list.  A blocked Bloom filter of limited size tells
so without a shuffle; only the few that it lets through are joined with the
list itself, which removes its false positives.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.runtime import cut_lineage

WORDS = 4  # 64-bit words in a block; each URL sets one bit in each
BITS_PER_URL = 16
MOST_BLOCKS = 2**17  # 4 MB of bits


def _after_scheme(url: Column) -> Column:
    """What follows the first ``://``; empty for null or a text without it."""
    at = F.instr(url, "://")
    return F.when(at > 0, url.substr(at + 3, F.length(url))).otherwise(F.lit(""))


def url_host(url: Column) -> Column:
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def canonical_url(url: Column) -> Column:
    """One form for URLs that lead to the same page; null without a host.

    Scheme, ``www.``, fragment, final slashes and tracking parameters
    (``utm_...``, ``ref``) go; the other parameters are sorted.
    """
    host = F.regexp_replace(url_host(url), r"^www\.", "")
    query = F.regexp_extract(_after_scheme(url), r"^[^?#]*\?([^#]*)", 1)
    kept = F.array_sort(F.filter(F.split(query, "&"), lambda p: ~p.rlike(r"^(utm_.*|ref=.*|ref)?$")))
    page = F.concat(host, F.rtrim(url_path(url), F.lit("/")))
    return F.when(host != "", F.concat(page, F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&")))
                                       .otherwise("")))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """Struct (rule, verdict) of the longest fitting rule, or null.

    Rules are (verdict, host, path).  One fits its host and all subdomains if
    the path starts with the rule's; among equally long ones the longer host wins.
    """
    ordered = sorted(rules, key=lambda r: (-len(r[1] + r[2]), -len(r[1]), r))
    fits = [F.when(((host == h) | host.endswith("." + h)) & path.startswith(p),
                   F.struct(F.lit(h + p).alias("rule"), F.lit(verdict).alias("verdict"))) for verdict, h, p in ordered]
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key, F.lit("block")), F.lit(blocks))


def _bits(key: Column) -> list[Column]:
    """The bit that a URL sets in each word of its block."""
    h = F.xxhash64(key)
    one = F.lit(1).cast("long")
    return [F.call_function("shiftleft", one, F.shiftrightunsigned(h, 6 * i).bitwiseAND(F.lit(63)).cast("int"))
            for i in range(WORDS)]


def url_bloom_filter(listed: DataFrame) -> tuple[DataFrame, int]:
    """Blocks ``block, w0..w3`` of a Bloom filter of the column ``listed_url``, and their greatest number."""
    n = listed.count()
    blocks = min(MOST_BLOCKS, 1 + n * BITS_PER_URL // (64 * WORDS))
    key = F.col("listed_url")
    bits = listed.select(_block(key, blocks).alias("block"), *(b.alias(f"w{i}") for i, b in enumerate(_bits(key))))
    return bits.groupBy("block").agg(*(F.bit_or(f"w{i}").alias(f"w{i}") for i in range(WORDS))), blocks


def judge_urls(pages: DataFrame, listed: DataFrame, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    """``page_id, host, path, rule, verdict, listed`` for every row of ``pages``.

    The longest fitting rule decides.  Without one, a URL whose canonical
    form is also that of a URL in ``listed`` (column ``url``) is blocked and
    any other allowed.  A null URL, or one without ``://``, has an empty host
    and path and is allowed.  Repeated rows stay; repeated and null URLs of
    the list don't matter; either table may be empty.
    """
    listed = cut_lineage(listed.select(canonical_url(F.col("url")).alias("listed_url"))
                         .where("listed_url is not null").distinct(), "listed-urls")
    bloom, blocks = url_bloom_filter(listed)
    url = F.col("url")
    judged = (pages.select("page_id", url_host(url).alias("host"), url_path(url).alias("path"),
                           canonical_url(url).alias("canonical"))
              .withColumn("found", matching_rule(F.col("host"), F.col("path"), rules)))
    # At most MOST_BLOCKS rows, however long the list is.
    tested = judged.withColumn("block", _block(F.col("canonical"), blocks)).join(F.broadcast(bloom), "block", "left")
    passes = F.coalesce(reduce(Column.__and__, (F.col(f"w{i}").bitwiseAND(b) == b
                                                for i, b in enumerate(_bits(F.col("canonical"))))), F.lit(False))
    sure = tested.where(~passes).withColumn("listed", F.lit(False))
    maybe = (tested.where(passes).join(listed, F.col("canonical") == F.col("listed_url"), "left")
             .withColumn("listed", F.col("listed_url").isNotNull()).drop("listed_url"))
    return sure.unionByName(maybe).select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.when(F.col("listed"), "block").otherwise("allow")).alias("verdict"), "listed")
