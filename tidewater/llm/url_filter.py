"""Exact block lists for page addresses without a join, by cascaded Bloom filters.

A Bloom filter answers "listed" for every listed key and, now and then, for an
unlisted one.  When all keys that will ever be asked are known, here all hosts
of the crawl, those false positives can be listed too: a second filter holds
them, a third the listed keys that the second one claims wrongly, and so on
until none is left.  Reading the levels in turn then gives the exact answer
for every host of the crawl.  Each level is an array of 64-bit words in one
row, so judging a page takes a few array reads instead of a join.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.tables import stored

#: Each level claims about one unlisted key for this many listed ones, so levels shrink by it.
KEYS_PER_FALSE_CLAIM = 16
#: A filter is sent to every task, so a level may take 64 MB at most: over 30 million listed hosts.
MAX_WORDS = 8 * 1024 * 1024

# (host, path, verdict); a rule also holds for subdomains and longer paths.
RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
# Parts of host names, between dots and hyphens, that name a trade in advertising, betting, adult content or pills.
SPAM_TERMS = (
    "ads", "adult", "bet", "bets", "betting", "casino", "escort", "jackpot", "pills", "poker", "porn", "slots", "spam",
    "viagra", "xxx",
)
#: A page is junk if more than this share of its words holds a run of symbols such as ``###``.
JUNK_WORD_SHARE = 0.1


def url_host(url: Column) -> Column:
    """From the first ``://`` to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), upper, upper.lower())


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))


class HostCascade:
    """Exact membership of hosts in a list, for all hosts of one corpus."""

    def __init__(self, hosts: DataFrame, listed: DataFrame):
        """``hosts``: the corpus's ``host`` column; ``listed``: ``site`` names.

        A host is listed if it or a parent domain is a listed site.  NULL and
        empty hosts are never listed.
        """
        known = hosts.where("host != ''").distinct()
        parts = F.split("host", r"\.")
        parents = F.transform(
            F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), ".")
        )
        under = known.select("host", F.explode(parents).alias("site")).join(listed, "site", "left_semi").select("host")
        marked = known.select("host", F.lit(False).alias("listed")).unionByName(
            under.select("host", F.lit(True).alias("listed"))
        )
        universe = stored(marked.groupBy("host").agg(F.max("listed").alias("listed")), "host-universe")
        #: Per level: the filter's row, its bits and its number of hashes.
        self.levels: list[tuple[DataFrame, int, int]] = []
        keys, others = universe.where("listed"), universe.where("NOT listed")
        n_others = others.count()
        while n_keys := keys.count():
            self.levels.append(self._level(keys, n_keys, n_others))
            keys, others = others.where(self._holds(F.col("host"), len(self.levels) - 1)), keys
            n_others = n_keys

    def _positions(self, host: Column, level: int, bits: int, hashes: int) -> list[Column]:
        return [F.pmod(F.xxhash64(host, F.lit(level), F.lit(i)), F.lit(bits)) for i in range(hashes)]

    def _level(self, keys: DataFrame, count: int, others: int) -> tuple[DataFrame, int, int]:
        # A Bloom filter needs log2(1 / rate) / ln 2 bits a key for a rate of false claims.
        doublings = max(1.0, math.log2(KEYS_PER_FALSE_CLAIM * max(others, 1) / count))
        words, hashes = int(count * doublings / math.log(2)) // 64 + 1, round(doublings)
        if words > MAX_WORDS:
            raise ValueError(f"{count} keys need a filter of {words * 8} bytes; the limit is {MAX_WORDS * 8}")
        at = F.explode(F.array(*self._positions(F.col("host"), len(self.levels), words * 64, hashes)))
        bits = keys.select(at.alias("at")).select(
            F.shiftright("at", 6).alias("word"),
            F.expr("shiftleft(1L, CAST(at & 63 AS INT))").alias("bits"),
        )
        empty = keys.sparkSession.range(words).select(F.col("id").alias("word"), F.lit(0).cast("long").alias("bits"))
        rows = bits.unionByName(empty).groupBy("word").agg(F.bit_or("bits").alias("bits"))
        level = rows.agg(F.array_sort(F.collect_list(F.struct("word", "bits"))).alias("rows"))
        return stored(level.select(F.col("rows.bits").alias("bits")), "host-filter"), words * 64, hashes

    def _holds(self, host: Column, level: int) -> Column:
        filter_row, bits, hashes = self.levels[level]
        words = filter_row.scalar()
        held = F.lit(True)
        for at in self._positions(host, level, bits, hashes):
            word = F.get(words, F.shiftright(at, 6).cast("int"))
            held = held & (F.getbit(word, at.bitwiseAND(F.lit(63)).cast("int")) == 1)
        return held

    def listed(self, host: Column) -> Column:
        """Whether a host of the corpus is listed."""
        answer = F.lit(False)
        for level in reversed(range(len(self.levels))):
            answer = self._holds(host, level) & ~answer
        return F.coalesce(answer, F.lit(False)) & (F.coalesce(host, F.lit("")) != "")


def judge_pages(pages: DataFrame, listed: DataFrame, rules: tuple[tuple[str, str, str], ...] = RULES) -> DataFrame:
    """Host, path, deciding rule and verdict for every row of ``pages``.

    The longest fitting rule decides.  Without one, a page is blocked if its
    host is listed.  A URL that is NULL or has no ``://`` has an empty host and
    path, which no rule fits and no list holds, so it is allowed.  Repeated rows
    get one verdict each.
    """
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    cascade = HostCascade(parts.select("host"), listed)
    rule, verdict = F.lit(None).cast("string"), F.when(cascade.listed(F.col("host")), "block").otherwise("allow")
    for host, path, says in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(path)
        rule, verdict = F.when(fits, host + path).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return parts.select("page_id", "host", "path", rule.alias("rule"), verdict.alias("verdict"))


def spam_sites(pages: DataFrame) -> DataFrame:
    """The ``site`` names to block: hosts with a spam term in their name or with mostly junk pages.

    Repeated rows count as often as they occur.  NULL pages are not junk, and
    rows without a host list nothing.
    """
    words, junk = F.regexp_count("html", F.lit(r"\S+")), F.regexp_count("html", F.lit(r"[#*%$|]{3}"))
    judged = pages.select(
        url_host(F.col("url")).alias("site"), F.coalesce(junk > words * JUNK_WORD_SHARE, F.lit(False)).alias("junk")
    )
    hosts = judged.where("site != ''").groupBy("site").agg(F.avg(F.col("junk").cast("int")).alias("junk_share"))
    named = F.arrays_overlap(F.split("site", r"[.-]"), F.array(*map(F.lit, SPAM_TERMS)))
    return hosts.where(named | (F.col("junk_share") > 0.5)).select("site")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by the rules and the spam sites found among the pages."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    return judge_pages(pages, stored(spam_sites(pages), "spam-sites"))
