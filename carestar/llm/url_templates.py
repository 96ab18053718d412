"""Judge urls by rules for hosts and, where none fits, by labelled path templates.

The paths of a host form a tree of segments.  Numbers in a segment are wildcards from the start.  Level by level,
children whose share of blocked urls does not differ from their siblings' by more than chance are
merged, and so are the children without labels of a node that has too many.  The two kinds stay apart, so labels
of one section never judge another that has none.  What remains are templates such as ``/en/*``.
A template is blocked if the share of blocked urls among its labelled ones, smoothed towards one half, is high enough.
Urls are counted per template before anything is joined, so a large host costs no more than its templates.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carestar.llm.storage import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Merged children with and without labels; no segment of a path holds a slash.
LABELLED, UNLABELLED = "/labelled", "/unlabelled"
URL = r"(?s)\A.*?://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """Block or allow a host and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, query or fragment; A-Z lower-cased; empty without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, URL, 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, URL, 2), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; NULL if none does."""
    found = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path),
            F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda r: len(r.host + r.path), reverse=True)
    ]
    return F.coalesce(*found) if found else F.lit(None).cast("struct<rule:string,verdict:string>")


def path_templates(urls: DataFrame, depth: int = 6, most_children: int = 50, deviations: float = 2.0) -> DataFrame:
    """The template of each distinct path shape of a host.

    ``urls`` has ``host``, ``shape`` (segments), ``labelled`` and ``blocked`` (counts).  Segments below ``depth`` stay as they are.
    Merged segments are ``LABELLED`` or ``UNLABELLED``.
    """
    tree = urls.withColumn("template", F.col("shape"))
    deepest = urls.agg(F.max(F.size("shape"))).first()[0] or 0
    for level in range(min(depth, deepest)):
        parent = F.slice("template", 1, level) if level else F.array().cast("array<string>")
        child = F.get("template", F.lit(level))
        nodes = tree.withColumns({"parent": parent, "child": child})
        children = nodes.where("child is not null").groupBy("host", "parent", "child").agg(
            F.sum("labelled").alias("n"), F.sum("blocked").alias("bad")
        )
        parents = children.groupBy("host", "parent").agg(
            F.count(F.lit(1)).alias("children"), (F.sum("bad") / F.nullif(F.sum("n"), F.lit(0))).alias("share")
        )
        expected = F.col("share") * (1 - F.col("share")) / F.col("n")
        alike = (F.col("n") > 0) & (F.pow(F.col("bad") / F.nullif("n", F.lit(0)) - F.col("share"), 2) <= deviations**2 * expected)
        merged = children.join(parents, ["host", "parent"]).withColumn("alike", F.coalesce(alike, F.lit(False)).cast("int"))
        siblings = Window.partitionBy("host", "parent")
        merged = merged.withColumn("all_alike", F.sum("alike").over(siblings)).where(
            ((F.col("n") == 0) & (F.col("children") > most_children)) | ((F.col("alike") == 1) & (F.col("all_alike") > 1))
        )
        merged = merged.select("host", "parent", "child", F.when(F.col("n") > 0, LABELLED).otherwise(UNLABELLED).alias("merged"))
        tree = nodes.join(merged, ["host", "parent", "child"], "left").withColumn(
            "template",
            F.transform("template", lambda s, i: F.when(i == level, F.coalesce("merged", s)).otherwise(s)),
        ).drop("parent", "child", "merged")
        # The next level reads this one several times.
        tree = stored(tree, "url-tree")
    return tree


def judge_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    purity: float = 0.8,
    smoothing: float = 10.0,
    url_column: str = "url",
    label_column: str | None = None,
) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (that fits), ``template``, ``purity`` and ``verdict`` (block or allow).

    Where a rule fits, its verdict holds and is the url's label.  ``label_column`` may label the others (block, allow or NULL);
    templates learn from those labels too.  Urls without a rule are blocked if their template's blocked share is at
    least ``purity`` after adding ``smoothing`` urls of which half are blocked; without labels that never happens.  A
    NULL url, or one without ``://``, has an empty host and path and is allowed.  The columns replace input columns of the same name.

    Merged segments read ``*`` like numbers, so templates that were kept apart can read alike with different purity.
    """
    url = F.col(url_column).cast("string")
    made = ["host", "path", "rule", "template", "purity", "verdict"]
    others = [c for c in pages.columns if c not in made]
    given = F.col(label_column) if label_column else F.lit(None)
    split = pages.select(
        F.struct(*others).alias("page"), url_host(url).alias("host"), url_path(url).alias("path"), given.cast("string").alias("given")
    )
    split = split.withColumns(
        {
            "found": fitting_rule(F.col("host"), F.col("path"), rules),
            "shape": F.split(F.regexp_replace(F.regexp_replace("path", r"\A/", ""), r"[0-9]+", "*"), "/"),
        }
    )
    label = F.coalesce("found.verdict", F.when(F.col("given").isin("block", "allow"), F.col("given")))
    shapes = split.groupBy("host", "shape").agg(F.count(label).alias("labelled"), F.count_if(label == "block").alias("blocked"))
    tree = path_templates(stored(shapes, "url-shapes"))
    share = (F.sum("blocked") + smoothing / 2) / (F.sum("labelled") + smoothing)
    pure = tree.groupBy("host", "template").agg(share.alias("purity"))
    judged = stored(tree.join(pure, ["host", "template"]).select("host", "shape", "template", "purity"), "url-templates")
    segments = F.transform("template", lambda s: F.when(s.isin(LABELLED, UNLABELLED), "*").otherwise(s))
    verdict = F.coalesce("found.verdict", F.when(F.col("purity") >= purity, F.lit("block")).otherwise(F.lit("allow")))
    return split.join(judged, ["host", "shape"], "left").select(
        *[F.col("page")[c].alias(c) for c in others],
        "host",
        "path",
        F.col("found.rule").alias("rule"),
        F.concat(F.lit("/"), F.array_join(segments, "/")).alias("template"),
        "purity",
        verdict.alias("verdict"),
    )
