"""URL filtering with a path-template tree.

Each host's paths form a tree of segments. From the root down to the end of the
paths, sibling branches whose labelled share of blocked urls does not differ
significantly are merged into a wildcard. The resulting
templates are rejected when their smoothed share of blocked labels is high.
Listed rules supply the labels and always win over the templates.
"""

from __future__ import annotations

import functools
import operator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecart.llm.common import ascii_lower, table, written

#: (verdict, host and path prefix); the longest rule that fits decides.
RULES = [
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in ASCII lower case and path; both empty without ``://``."""
    parts = r"^(?s:.*?)://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return ascii_lower(F.regexp_extract(url, parts, 1)), F.regexp_extract(url, parts, 2)


def fitting_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest fitting rule as a struct of rule and verdict, else null.

    A rule fits its host and all subdomains when the path starts with the rule's path.
    """
    found = []
    for verdict, rule in sorted(rules, key=lambda r: (-len(r[1]), r[1])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*found) if found else F.lit(None).cast("struct<rule:string,verdict:string>")


def with_value(rows: DataFrame, hot: DataFrame, rest: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``value`` by ``keys``, null where neither table has them.

    ``hot`` holds the few keys of very many rows and is broadcast. Their rows,
    and those without a key, are then spread over all tasks, while the other
    rows meet ``rest`` by key.
    """
    spread_by = [c for c, kind in rows.dtypes if "map<" not in kind]
    near = rows.join(F.broadcast(hot.withColumnRenamed("value", "_hot")), keys, "left")
    no_key = functools.reduce(operator.or_, [F.col(k).isNull() for k in keys])
    near = near.withColumn("_spread", F.when(F.col("_hot").isNotNull() | no_key, F.xxhash64(*spread_by)).otherwise(0))
    rest = rest.withColumnRenamed("value", "_rest").withColumn("_spread", F.lit(0).cast("bigint"))
    return near.join(rest, [*keys, "_spread"], "left").withColumn("value", F.coalesce("_hot", "_rest")).drop("_hot", "_rest", "_spread")


def path_templates(urls: DataFrame, z: float = 2.0, hot: float = 1000) -> DataFrame:
    """Add ``template`` to rows of ``host``, ``path`` and ``blocked`` (null: unlabelled).

    Level by level, a branch keeps its literal segment if its own labels show
    that its blocked share differs from its node's; every other branch merges
    into ``*``. The bound on the chance of such labels, added up over the
    node's labelled branches, must be below that of ``z`` standard errors. So
    single urls don't stand out by luck, however many there are. Branches of
    more than ``hot`` urls are broadcast.
    """
    rows = urls.withColumns(
        {"_parts": F.filter(F.split("path", "/"), lambda s: s != ""), "template": F.col("host")}
    )
    level = 0
    while True:
        rows = rows.withColumn("_part", F.get("_parts", F.lit(level)))
        # Written, so that the next level's plan doesn't hold this one's many times.
        branches = written(
            rows.where(F.col("_part").isNotNull())
            .groupBy("template", "_part")
            .agg(F.count("*").alias("n"), F.count("blocked").alias("labelled"), F.coalesce(F.sum(F.col("blocked").cast("long")), F.lit(0)).alias("bad")),
            "branches",
        )
        nodes = branches.groupBy("template").agg(
            F.count_if(F.col("labelled") > 0).alias("children"), F.sum("labelled").alias("all_labelled"), F.sum("bad").alias("all_bad")
        )
        # Where all labels agree no branch can differ, nor can any below it.
        nodes = nodes.where("all_bad > 0 and all_bad < all_labelled")
        if nodes.isEmpty():
            break
        # Smoothed, so that a share near 0 or 1 is not taken as certain.
        share = (F.col("all_bad") + 0.5) / (F.col("all_labelled") + 1)
        good = F.col("labelled") - F.col("bad")
        surprise = lambda n, expected: F.when(n > 0, n * F.log(n / expected)).otherwise(0.0)
        apart = surprise(F.col("bad"), share * F.col("labelled")) + surprise(good, (1 - share) * F.col("labelled")) > z * z / 2 + F.log("children")
        literal = branches.where("labelled > 0").join(nodes, "template").where(apart).select("template", "_part", "n", F.lit(True).alias("value"))
        large = branches.where(F.col("n") > hot).select("template", "_part").join(literal.drop("n"), ["template", "_part"], "left").fillna(False, "value")
        segment = F.when(F.col("_part").isNull(), "").when(F.col("value"), F.concat(F.lit("/"), F.col("_part"))).otherwise("/*")
        rows = (
            with_value(rows, large, literal.where(F.col("n") <= hot).drop("n"), ["template", "_part"])
            .withColumn("template", F.concat("template", segment))
            .drop("value", "_part")
        )
        level += 1
        if level % 3 == 0:
            rows = written(rows, "urls")
    rest = F.greatest(F.size("_parts") - level, F.lit(0))
    return rows.withColumn("template", F.concat("template", F.repeat(F.lit("/*"), rest))).drop("_parts", "_part")


def judge_urls(urls: DataFrame, rules: list[tuple[str, str]], url: str = "url", smoothing: float = 4.0, reject: float = 0.5) -> DataFrame:
    """Add host, path, rule, verdict, template and the template's ``purity``.

    Purity is the blocked share of a template's labelled urls, smoothed toward
    the share over all templates by ``smoothing`` imagined urls. Urls without a
    rule are blocked when it exceeds ``reject``. Null and malformed urls have
    an empty host and are judged together like any other host.
    """
    # At most a thousand branches or templates can hold more urls than this.
    hot = urls.count() / 1000
    host, path = host_and_path(F.col(url))
    rows = urls.withColumns({"host": host, "path": path})
    rows = rows.withColumn("_rule", fitting_rule(F.col("host"), F.col("path"), rules))
    rows = path_templates(rows.withColumn("blocked", F.col("_rule.verdict") == "block"), hot=hot)
    templates = rows.groupBy("template").agg(
        F.count("*").alias("n"), F.count("blocked").alias("_labelled"), F.coalesce(F.sum(F.col("blocked").cast("long")), F.lit(0)).alias("_bad")
    )
    templates = written(templates, "templates")
    overall = templates.agg(((F.sum("_bad") + 0.5) / (F.sum("_labelled") + 1)).alias("_share"))
    purity = (F.col("_bad") + smoothing * F.col("_share")) / (F.col("_labelled") + smoothing)
    judged = templates.join(F.broadcast(overall)).select("template", "n", purity.alias("value"))
    rows = with_value(rows, judged.where(F.col("n") > hot).drop("n"), judged.where(F.col("n") <= hot).drop("n"), ["template"])
    return rows.withColumnRenamed("value", "purity").withColumns(
        {
            "rule": F.col("_rule.rule"),
            "verdict": F.coalesce(F.col("_rule.verdict"), F.when(F.col("purity") > reject, "block").otherwise("allow")),
        }
    ).drop("_rule", "blocked")


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the address of every page."""
    pages = table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages, RULES).select("page_id", "host", "path", "rule", "verdict", "template", "purity")
