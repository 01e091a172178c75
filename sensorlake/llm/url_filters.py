"""URL filters: allow and block rules on hosts and path prefixes.

Each URL is expanded into the host-suffix and path-prefix expressions that a
rule could name. Expressions meet rules in an equi-join on a short hash prefix;
the full digest then confirms the match and the longest rule decides. All work
is done by built-in functions.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.storage import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Host and path of a URL: what follows the first ``://``.
URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"

#: (host, path prefix, verdict)
DEFAULT_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)

PAGE_VERDICTS_SQL = r"""
WITH parts AS (
  SELECT page_id,
         translate(coalesce(regexp_extract(url, '^.*?://([^/?#]*)([^?#]*)', 1, 's'), ''),
                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
         coalesce(regexp_extract(url, '^.*?://([^/?#]*)([^?#]*)', 2, 's'), '') AS path
  FROM pages
), rules(h, p, v) AS (
  VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
         ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), judged AS (
  SELECT *, (SELECT max_by({'rule': h || p, 'verdict': v}, length(h || p)) FROM rules
             WHERE (host = h OR ends_with(host, '.' || h)) AND starts_with(path, p)) AS hit
  FROM parts
)
SELECT page_id, host, path, hit.rule AS rule, coalesce(hit.verdict, 'allow') AS verdict FROM judged
"""


def rule_table(spark: SparkSession, rules: Iterable[tuple[str, str, str]]) -> DataFrame:
    """Rules given as (host, path prefix, verdict) tuples, as a table."""
    rows = [F.struct(F.lit(h).alias("host"), F.lit(p).alias("path"), F.lit(v).alias("verdict")) for h, p, v in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def url_host(url: Column) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, URL_PARTS, 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, URL_PARTS, 2), F.lit(""))


def _short_hash(expression: Column) -> Column:
    return F.shiftright(F.xxhash64(expression), 32).cast("int")


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", default: str = "allow") -> DataFrame:
    """The verdict on every row's URL.

    ``rules`` has columns host, path and verdict. A rule fits its host and all
    subdomains if the URL's path starts with the rule's path; the longest rule
    wins, and ``block`` wins between equal ones. URLs that no rule fits get
    ``default`` and a null rule. Returns ``id_col``, ``url_col``, host, path,
    rule and verdict, one row for each input row, repeated rows included. A
    null URL or one without ``://`` has an empty host and path.
    """
    rules = rules.select(
        F.concat("host", "path").alias("rule"),
        "verdict",
        F.size(F.split("host", r"\.")).alias("labels"),
        F.length("path").alias("chars"),
    ).where(F.col("rule").isNotNull() & F.col("verdict").isNotNull())
    # The shapes in use (host labels, path characters) are few however many
    # rules there are, as hosts and paths are short.
    shapes = [(r.labels, r.chars) for r in rules.select("labels", "chars").distinct().collect()]
    url = F.col(url_col)
    host, path = url_host(url), url_path(url)
    suffix, prefix = F.substring_index, F.substring
    forms = [F.concat(suffix("__host", ".", -labels), prefix("__path", 1, chars)) for labels, chars in shapes]
    expanded = pages.select(F.col(id_col).alias("__id"), url.alias("__url"), host.alias("__host"), path.alias("__path")).select(
        "__id", "__url", F.posexplode(F.array(*forms or [F.lit("")])).alias("__form", "__expression")
    )
    # Rules that share a hash prefix form one row, so an expression meets one row at most.
    chars, block = F.length("rule").alias("chars"), (F.col("verdict") == "block").alias("block")
    rule = F.struct(chars, block, "rule", "verdict", F.sha2("rule", 256).alias("digest"))
    keyed = rules.groupBy(_short_hash(F.col("rule")).alias("__key")).agg(F.collect_set(rule).alias("__rules"))
    met = expanded.withColumn("__key", _short_hash(F.col("__expression"))).join(keyed, "__key", "left")
    digest = F.sha2("__expression", 256)
    hit = F.array_max(F.filter("__rules", lambda r: r.digest == digest))
    # One partial aggregate brings a row's expressions together again; equal
    # rows are counted by their first expression and given back below.
    judged = met.groupBy("__id", "__url").agg(F.max(hit).alias("__hit"), F.count_if(F.col("__form") == 0).alias("__rows"))
    return judged.select(
        F.col("__id").alias(id_col),
        F.col("__url").alias(url_col),
        url_host(F.col("__url")).alias("host"),
        url_path(F.col("__url")).alias("path"),
        F.col("__hit.rule").alias("rule"),
        F.coalesce("__hit.verdict", F.lit(default)).alias("verdict"),
        F.explode(F.sequence(F.lit(1), F.col("__rows"))).alias("__copy"),
    ).drop("__copy")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every crawled page."""
    pages = read_table(spark, folder, "pages")
    return judge_urls(pages, rule_table(spark, DEFAULT_RULES)).drop("url")
