"""URL rules looked up in Bloom filter cascades.

A Bloom filter of the listed keys errs on some keys of the corpus.  A second
filter holds exactly those, a third the listed keys on which the second one
errs, and so on until no error is left.  As the filters are fitted to every
key the corpus can ask for, the answers are exact, and looking up a url needs
no join with the rules.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import byte_at, byte_table, free_name, quoted, read_table, written

# Bits used of each byte of a filter: the others would not be plain characters.
BITS = 7
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """From after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A to Z lower-cased; empty without one."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _positions(key: Column, level: int, hashes: int, size: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(level), F.lit(i)), F.lit(size)) for i in range(hashes)]


class BloomLevel:
    """One filter: its bits, seven a byte, and how they are found."""

    def __init__(self, keys: DataFrame, count: int, false_positives: float, level: int):
        self.level = level
        self.hashes = max(1, round(-math.log2(false_positives)))
        self.size = BITS * max(16, math.ceil(count * -math.log2(false_positives) * 1.4427 / BITS))
        places = keys.select(F.explode(F.array(*_positions(F.col("key"), level, self.hashes, self.size))).alias("at"))
        ones = places.select(F.floor(F.col("at") / BITS).alias("place"),
                             F.call_function("shiftleft", F.lit(1), (F.col("at") % BITS).cast("int")).alias("value"))
        self.bits = byte_table(ones, self.size // BITS)

    def holds(self, key: Column) -> Column:
        def bit(at: Column) -> Column:
            return F.getbit(byte_at(self.bits, F.floor(at / BITS)), (at % BITS).cast("int")) == 1

        return reduce(lambda a, b: a & b, map(bit, _positions(key, self.level, self.hashes, self.size)))


def build_cascade(universe: DataFrame) -> list[BloomLevel]:
    """Filters that tell listed from other keys of ``universe`` (key, listed) without error.

    The filters take about two bytes a listed key, however many others there
    are, if these outnumber the listed ones by less than a million to one.
    """
    sizes = {r["listed"]: r["n"] for r in universe.groupBy("listed").agg(F.count("*").alias("n")).collect()}
    inside, others = universe.where("listed"), universe.where("not listed")
    count, levels = sizes.get(True, 0), []
    rate = min(0.5, max(1e-9, count / max(1, sizes.get(False, 0)) / math.sqrt(2)))
    while count:
        level = BloomLevel(inside, count, rate, len(levels))
        levels.append(level)
        inside, others = written(others.where(level.holds(F.col("key"))), "url-errors"), inside
        count, rate = inside.count(), 0.5
    return levels


def listed(levels: list[BloomLevel], key: Column) -> Column:
    """Whether a key of the universe is listed: odd filters say yes, even ones take it back."""
    answer = F.lit(len(levels) % 2 == 1)
    for i, level in reversed(list(enumerate(levels))):
        answer = F.when(level.holds(key), answer).otherwise(F.lit(i % 2 == 1))
    return answer


def _candidates(host: Column, path: Column, shapes: list[tuple[int, int]]) -> Column:
    """Every key a rule for this url could have, given the rules' numbers of labels and path lengths."""
    labels = F.size(F.split(host, r"\."))
    keys = [F.when((labels >= n) & (F.char_length(path) >= length),
                   F.concat(F.substring_index(host, ".", -n), F.substring(path, 1, length))) for n, length in shapes]
    return F.array_compact(F.array(*keys)) if keys else F.array().cast("array<string>")


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", url_col: str = "url") -> DataFrame:
    """Adds host, path, rule and verdict to the rows of ``pages``.

    ``rules`` has the columns host, path and verdict (allow or block).  A rule
    fits its host and all subdomains if the url's path starts with the rule's.
    The longest rule wins; between two verdicts for one rule, block does.
    Urls that no rule fits, null urls and urls without ``://`` get ``default``
    and a null rule.  Columns of ``pages`` with the names of new ones are replaced.
    """
    rules = written(rules.select(F.translate("host", UPPER, LOWER).alias("host"), F.col("path"), F.col("verdict"))
                    .where("host is not null and path is not null"), "url-rules")
    shape = rules.select(F.size(F.split("host", r"\.")).alias("n"), F.char_length("path").alias("length")).distinct()
    shapes = sorted((r["n"], r["length"]) for r in shape.collect())
    parts = pages.select(host_of(quoted(url_col)).alias("host"), path_of(quoted(url_col)).alias("path"))
    asked = parts.select(F.explode(_candidates(F.col("host"), F.col("path"), shapes)).alias("key"))
    named = rules.select(F.concat("host", "path").alias("key"), "verdict")
    keys = written(asked.select("key", F.lit(None).cast("string").alias("verdict")).union(named).groupBy("key")
                   .agg(*[F.coalesce(F.max(F.col("verdict") == v), F.lit(False)).alias(v) for v in ("allow", "block")]), "url-keys")
    cascades = {v: build_cascade(keys.select("key", F.col(v).alias("listed"))) for v in ("allow", "block")}

    host, path, best = (free_name(pages, x) for x in ("host", "path", "rule"))

    def rated(key: Column) -> Column:
        verdict = F.when(listed(cascades["block"], key), "block").when(listed(cascades["allow"], key), "allow")
        return F.struct(F.char_length(key).alias("length"), verdict.alias("verdict"), key.alias("key"))

    fitting = F.filter(F.transform(_candidates(quoted(host), quoted(path), shapes), rated),
                       lambda x: x["verdict"].isNotNull())
    found = (pages.withColumn(host, host_of(quoted(url_col))).withColumn(path, path_of(quoted(url_col)))
             .withColumn(best, F.array_max(fitting)))
    others = [quoted(c) for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    return found.select(*others, quoted(host).alias("host"), quoted(path).alias("path"),
                        quoted(best)["key"].alias("rule"), F.coalesce(quoted(best)["verdict"], F.lit(default)).alias("verdict"))


# Host, path and verdict of the rules applied to crawled pages.
PAGE_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict of the page rules on every url of ``pages``."""
    rows = F.array(*[F.struct(*[F.lit(v).alias(k) for k, v in zip(("host", "path", "verdict"), rule)]) for rule in PAGE_RULES])
    rules = spark.range(1).select(F.inline(rows))
    return judge_urls(read_table(spark, folder, "pages").select("page_id", "url"), rules).drop("url")


# The same result stated in DuckDB's SQL over a view named pages.
PAGE_VERDICTS_SQL = r"""
with rules(rule_host, rule_path, rule_verdict) as (values
  ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
  ('com', '/fr/', 'allow'), ('com', '/de/', 'block')),
parts as (
  select page_id,
         translate(coalesce(regexp_extract(url, '^.*?://([^/?#]*)', 1, 's'), ''),
                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as host,
         coalesce(regexp_extract(url, '^.*?://[^/?#]*([^?#]*)', 1, 's'), '') as path
  from pages)
select page_id, any_value(host) as host, any_value(path) as path,
       arg_max(rule_host || rule_path, length(rule_host || rule_path)) as rule,
       coalesce(arg_max(rule_verdict, length(rule_host || rule_path)), 'allow') as verdict
from parts left join rules
  on (host = rule_host or ends_with(host, '.' || rule_host)) and starts_with(path, rule_path)
group by page_id
"""
