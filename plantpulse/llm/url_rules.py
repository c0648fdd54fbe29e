"""Block and allow rules for urls, joined by a sorted sweep over reversed hosts.

A host is written from its last label to its first (``net.example.www.``), so a
rule's host and all its subdomains are one interval of that order. Sorting hosts
and rule starts together, the last start before a host names the innermost rule
that can hold it; that rule carries the stack of rules around it, and those whose
interval has ended are dropped from the stack.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# What url_rules over pages(page_id, url) with four fixed rules returns, in DuckDB SQL.
URL_VERDICTS_SQL = r"""
WITH u AS (
  SELECT page_id, position('://' IN url) AS pos, url FROM pages
), p AS (
  SELECT page_id, CASE WHEN pos > 0 THEN substr(url, pos + 3) ELSE '' END AS rest FROM u
), h AS (
  SELECT page_id, translate(regexp_extract(rest, '^[^/?#]*'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
         regexp_extract(rest, '^[^/?#]*([^?#]*)', 1) AS path FROM p
), r(rule_host, rule_path, verdict) AS (
  VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
), m AS (
  SELECT page_id, rule_host || rule_path AS rule, verdict,
         row_number() OVER (PARTITION BY page_id ORDER BY length(rule_host || rule_path) DESC) AS n
  FROM h JOIN r ON (host = rule_host OR ends_with(host, '.' || rule_host)) AND starts_with(path, rule_path)
)
SELECT DISTINCT h.page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict
FROM h LEFT JOIN m ON h.page_id = m.page_id AND n = 1
"""


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z lower-cased, and path of a url; both empty for null or without ``://``."""
    rest = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda n: F.coalesce(F.regexp_extract(url, rest, n), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def host_key(host: Column) -> Column:
    """Labels from last to first, each followed by a dot."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _stacks(rules: DataFrame) -> DataFrame:
    """For each rule host: its key and the rules on it and on the hosts around it."""
    rules = rules.select(host_key(F.col("host")).alias("key"),
                         F.struct(F.length(F.concat("host", "path")).alias("size"), (F.col("verdict") == "block").alias("block"),
                                  F.concat("host", "path").alias("rule"), "path", "verdict",
                                  host_key(F.col("host")).alias("inside")).alias("rule"))
    own = rules.groupBy("key").agg(F.collect_set("rule").alias("own"))
    labels = F.split(F.col("key"), r"\.")
    around = own.select("key", F.explode(F.transform(F.sequence(F.lit(1), F.size(labels) - 1),
                                                     lambda n: F.concat(F.array_join(F.slice(labels, 1, n), "."), F.lit(".")))).alias("outer"))
    return (around.join(own.withColumnRenamed("key", "outer"), "outer").groupBy("key")
            .agg(F.flatten(F.collect_list("own")).alias("stack")))


def match_rules(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Add host, path, rule and verdict to ``pages``, which has a column url.

    ``rules`` holds (host, path, verdict). A rule fits its host and all subdomains if
    the path starts with its path; the longest wins, a block over an equally long
    allow. Without a rule the verdict is ``default`` and the rule is null. A null url,
    or one without ``://``, has an empty host and path. Columns of ``pages`` named
    host, path, rule or verdict are replaced; repeated pages are judged one by one.
    """
    host, path = url_parts(F.col("url"))
    pages = pages.drop("rule", "verdict").withColumn("host", host).withColumn("path", path)
    stacks = _stacks(rules).withColumn("zone", F.substring_index("key", ".", 2))
    # Rules on a last label alone span many zones; they join by that label.
    wide = stacks.where(F.size(F.split("key", r"\.")) == 2)
    wide = wide.select(F.substring_index("key", ".", 1).alias("label"), F.col("stack").alias("wide"))
    deep = stacks.where(F.size(F.split("key", r"\.")) > 2)
    hosts = pages.select("host").distinct().withColumn("key", host_key(F.col("host")))
    kind = stacks.schema["stack"].dataType
    sweep = Window.partitionBy("zone").orderBy("key", F.col("host").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    swept = (hosts.select("host", "key", F.lit(None).cast(kind).alias("stack"), F.substring_index("key", ".", 2).alias("zone"))
             .unionByName(deep.select(F.lit(None).cast("string").alias("host"), "key", "stack", "zone"))
             .withColumn("stack", F.last("stack", ignorenulls=True).over(sweep)).where("host is not null"))
    swept = (swept.withColumn("label", F.substring_index("key", ".", 1)).join(wide, "label", "left")
             .select("host", F.filter(F.array_union(F.coalesce("stack", F.array().cast(kind)),
                                                    F.coalesce("wide", F.array().cast(kind))),
                                      lambda r: F.col("key").startswith(r["inside"])).alias("stack"))
             .where(F.size("stack") > 0))
    fits = F.filter("stack", lambda r: F.col("path").startswith(r["path"]))
    return (pages.join(swept, "host", "left").withColumn("__best", F.array_max(fits))
            .withColumn("rule", F.col("__best.rule")).withColumn("verdict", F.coalesce("__best.verdict", F.lit(default)))
            .drop("stack", "__best"))


def rule_table(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Rules given as (host, path, verdict)."""
    rows = ", ".join("({}, {}, {})".format(*("'" + x.replace("\\", "\\\\").replace("'", "\\'") + "'" for x in r)) for r in rules)
    return spark.sql(f"SELECT * FROM VALUES {rows} AS t(host, path, verdict)")
