"""Allow or block web addresses by pattern rules, found through an index of tokens.

A rule's pattern names words that every address it fits must hold.  The rule is
filed under the one of them that the addresses hold least often.  An address
looks up its own words, and only the rules found there run their regular
expression on it, however many rules there are.

Patterns apply to host and path joined.  ``*`` stands for any characters, ``^``
for an end or a character other than an ASCII letter or digit, and a leading
``||`` for the start of the host or of one of its parent domains.  Only patterns
without ``||`` ignore the case of letters.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from raterlens.session import checkpoint_root

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
BROADCAST_RULES = 100_000

#: Words of gambling, pharmacy, adult and pirated-software sites.
SPAM_WORDS = (
    "bet", "bets", "casino", "casinos", "jackpot", "lottery", "poker", "slots",
    "cialis", "pharmacy", "pills", "viagra",
    "escort", "escorts", "porn", "sex", "xxx",
    "crack", "keygen", "torrents", "warez",
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z lower-cased, and path; both empty without ``://`` or for a null address."""
    host, path = (F.coalesce(F.regexp_extract(url, ADDRESS, group), F.lit("")) for group in (1, 2))
    return F.translate(host, UPPER, LOWER), path


def site_rules(spark: SparkSession, verdicts: Mapping[str, str]) -> DataFrame:
    """Rules such as ``{"example.net/en/": "allow"}``: the host, its subdomains, and paths that start so."""
    rows = [(rule, f"||{rule}", verdict, 1) for rule, verdict in verdicts.items()]
    return spark.createDataFrame(rows, "rule string, pattern string, verdict string, level int")


def word_rules(spark: SparkSession, words: Sequence[str] = SPAM_WORDS, verdict: str = "block") -> DataFrame:
    """Rules that fit addresses with any of the words; every site rule outranks them."""
    rows = [(word, f"^{word}^", verdict, 0) for word in words]
    return spark.createDataFrame(rows, "rule string, pattern string, verdict string, level int")


def _compiled(rules: DataFrame) -> DataFrame:
    """Adds ``regex`` and ``words``, the whole words that every fitting address holds."""
    anchored = F.col("pattern").startswith("||")
    body = F.when(anchored, F.expr("substring(pattern, 3)")).otherwise(F.col("pattern"))
    escaped = F.regexp_replace(body, r"[^A-Za-z0-9*^]", r"\\$0")
    wild = F.replace(escaped, F.lit("*"), F.lit(".*"))
    regex = F.replace(wild, F.lit("^"), F.lit("(?:^|$|[^A-Za-z0-9])"))
    start = F.when(anchored, F.lit(r"(?s)^(?:[^/]*\.)?")).otherwise(F.lit("(?si)"))
    whole = F.regexp_extract_all(F.translate("pattern", UPPER, LOWER), F.lit("(?<=[^a-z0-9*])[a-z0-9]+(?=[^a-z0-9*])"), F.lit(0))
    return rules.select("rule", "pattern", "verdict", "level", F.concat(start, regex).alias("regex"), whole.alias("words"))


def _index(rules: DataFrame, words: DataFrame) -> DataFrame:
    """The rules as ``found``, a list for each ``token``: their rarest word among ``words``, or the empty one."""
    named = rules.withColumn("token", F.explode_outer("words"))
    counts = words.join(_small(named.select("token").distinct()), "token", "left_semi").groupBy("token").agg(F.count("*").alias("n"))
    rarest = F.min(F.struct(F.coalesce("n", F.lit(0)), F.coalesce("token", F.lit("")).alias("token")))["token"]
    filed = named.join(counts, "token", "left").groupBy("rule", "verdict", "level", "regex").agg(rarest.alias("token"))
    return filed.groupBy("token").agg(F.collect_list(F.struct("level", "rule", "verdict", "regex")).alias("found"))


def _small(rules: DataFrame) -> DataFrame:
    """Broadcast rules if they are few enough; otherwise Spark joins them by shuffle."""
    return F.broadcast(rules) if len(rules.take(BROADCAST_RULES + 1)) <= BROADCAST_RULES else rules


def judge_addresses(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """The rule that decides about each address.

    ``pages`` needs ``page_id`` and ``url``; ``rules`` needs ``rule`` (its
    name), ``pattern``, ``verdict`` and ``level``.  Returns ``page_id``,
    ``host``, ``path`` and ``winner``, a struct of ``level``, ``length``,
    ``rule`` and ``verdict``: of the fitting rules the one of the highest level
    with the longest name, then the last by name and verdict.  It is null if no
    rule fits.

    A null address, or one without ``://``, has an empty host and path.  There
    is one row per input row, repeated ones and null ids included; other
    columns are left out.
    """
    checkpoint_root(pages.sparkSession)
    host, path = host_and_path(F.col("url"))
    places = pages.select("page_id", host.alias("host"), path.alias("path"))
    address = F.concat("host", "path")
    words = F.split(F.translate(address, UPPER, LOWER), "[^a-z0-9]+")
    # Each row has the empty token exactly once; rules without a whole word are filed there.
    tokens = places.withColumn("token", F.explode(F.array_union(F.array(F.lit("")), words)))
    index = _small(_index(_compiled(rules), tokens.select("token")).checkpoint())

    def fits(rule: Column) -> Column:
        return F.regexp_like(address, rule["regex"])

    def rated(rule: Column) -> Column:
        return F.struct(rule["level"].alias("level"), F.char_length(rule["rule"]).alias("length"),
                        rule["rule"].alias("rule"), rule["verdict"].alias("verdict"))

    best = F.array_max(F.transform(F.filter("found", fits), rated))
    looked_up = tokens.join(index, "token", "left").where("found is not null or token = ''")
    judged = looked_up.groupBy("page_id", "host", "path").agg(
        F.max(best).alias("winner"), F.count_if(F.col("token") == "").alias("rows"))
    return judged.withColumn("row", F.explode(F.sequence(F.lit(1).cast("long"), "rows"))).drop("row", "rows")
