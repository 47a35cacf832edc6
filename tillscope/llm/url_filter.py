"""URL filtering by host rules and by templates of paths.

Fixed rules decide first. For all other pages, each host's paths form a tree of segments,
which is walked from the host down: numbers become wildcards, and siblings are merged when
their labels do not differ statistically. Segments too rare for that test become a wildcard
where their labels do not contradict most of their rare siblings. A path thus falls under a template. Pages that the rules decide are its labelled examples: a
template is rejected when the smoothed share of blocked pages among them is high enough.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tillscope.functions.distributed import skew_safe_join
from tillscope.session import checkpoint_root

#: (verdict, rule): a rule is a host and the beginning of a path.
RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))
#: Segments of a path that may stay literal; those after them keep only their shape.
DEPTH = 3
#: With fewer pages, a segment is rare.
LEAST_PAGES = 5
#: So many imagined examples, and up to so many of the unlabelled pages, join the labelled ones with
#: this share of blocked ones. Few labels therefore reject nothing, and many decide alone.
PRIOR_PAGES, MOST_UNLABELLED, PRIOR_BLOCKED = 2.0, 3, 0.1
REJECTED = 0.5


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A to Z in lower
    case; empty for NULL and for URLs without ``://``."""
    return F.translate(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0), ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.locate("://", url)
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """(verdict, rule) of the longest rule for this host or a parent domain whose path begins
    the URL's; NULL if none does. Meant for lists of up to some hundred rules."""
    chosen = F.lit(None)
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        domain, slash, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + rest)
        chosen = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(chosen)
    return chosen


def _shape(path: Column) -> Column:
    """A path with every run of digits as ``#``, and long opaque segments as ``*``."""
    return F.regexp_replace(F.regexp_replace(path, "[0-9]+", "#"), "[^/]{40,}", "*")


def _smoothing() -> Column:
    return F.least(F.col("pages") - F.col("blocked") - F.col("allowed"), F.lit(MOST_UNLABELLED)) + PRIOR_PAGES


def _examples() -> Column:
    return F.col("blocked") + F.col("allowed") + _smoothing()


def _purity() -> Column:
    """The smoothed share of blocked pages among the examples."""
    return (F.col("blocked") + _smoothing() * PRIOR_BLOCKED) / _examples()


def path_templates(shapes: DataFrame) -> DataFrame:
    """``shapes`` (host, shape, pages, blocked, allowed) with the template of each shape."""
    sums = [F.sum(c).alias(c) for c in ("pages", "blocked", "allowed")]
    tree = shapes.withColumn("_segments", F.split("shape", "/")).withColumn("template", F.lit(""))
    for level in range(1, DEPTH + 1):
        tree = tree.withColumn("_segment", F.coalesce(F.get("_segments", F.lit(level)), F.lit("")))
        branches = tree.groupBy("host", "template", "_segment").agg(*sums)
        rare, mostly_blocked = F.col("pages") < LEAST_PAGES, F.col("blocked") > F.col("allowed")
        # A rare branch without labels is judged by how many rare siblings are blocked, not by their pages.
        share = (F.count_if(rare & mostly_blocked) + PRIOR_PAGES * PRIOR_BLOCKED) / (F.count_if(rare) + PRIOR_PAGES)
        parents = branches.groupBy("host", "template").agg((share > REJECTED).alias("_usual"))
        # Labels differ when the purities of two branches fall on different sides by more than chance.
        margin = F.sqrt(_purity() * (1 - _purity()) / _examples())
        labelled = F.col("blocked") + F.col("allowed") > 0
        leaning = F.when(_purity() - margin > REJECTED, "blocked") \
            .when((_purity() + margin < REJECTED) & (F.col("allowed") > 0), "allowed") \
            .when(labelled, "mixed").otherwise("unknown")
        unusual = labelled & (mostly_blocked != F.col("_usual"))
        judged = branches.join(parents, ["host", "template"]) \
            .withColumn("_kind", F.when(rare & unusual, "unusual").when(rare, "rare").otherwise(leaning))
        names = judged.groupBy("host", "template", "_kind").agg(F.min("_segment").alias("_first"),
                                                                F.max("_segment").alias("_last"))
        name = F.when((F.col("_kind") == "rare") & (F.col("_first") != F.col("_last")), "*") \
            .when(F.col("_first") == F.col("_last"), F.col("_first")) \
            .otherwise(F.concat(F.lit("{"), "_first", F.lit(".."), "_last", F.lit("}")))
        named = judged.join(names, ["host", "template", "_kind"]).select("host", "template", "_segment", name.alias("_name"))
        tree = tree.join(named, ["host", "template", "_segment"]).withColumn(
            "template", F.when(F.size("_segments") > level, F.concat("template", F.lit("/"), "_name"))
            .otherwise(F.col("template"))).drop("_name", "_segment").checkpoint()
    rest = F.when(F.size("_segments") > DEPTH + 1, F.concat(
        F.lit("/"), F.array_join(F.slice("_segments", DEPTH + 2, F.greatest(F.size("_segments"), F.lit(1))), "/")))
    return tree.withColumn("template", F.concat("template", F.coalesce(rest, F.lit("")))).drop("_segments")


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, url_col: str = "url") -> DataFrame:
    """``pages`` with five more columns: ``host``, ``path``, ``rule`` (the rule that decides,
    or NULL), ``template`` and ``verdict`` (``block`` or ``allow``).

    NULL URLs and those without ``://`` have an empty host and path and are allowed. Columns
    with these names are replaced; all others, and every row, are kept.
    """
    checkpoint_root(pages.sparkSession)
    made = ("host", "path", "rule", "template", "verdict")
    url = F.col(url_col)
    named = pages.withColumns({"_host": F.coalesce(url_host(url), F.lit("")), "_path": F.coalesce(url_path(url), F.lit(""))})
    ruled = named.withColumn("_rule", matching_rule(F.col("_host"), F.col("_path"), rules)) \
        .withColumn("_shape", _shape(F.col("_path")))
    known = F.col("_rule.verdict")
    shapes = ruled.groupBy(F.col("_host").alias("host"), F.col("_shape").alias("shape")).agg(
        F.count("*").alias("pages"), F.count_if(known == "block").alias("blocked"),
        F.count_if(known == "allow").alias("allowed")).checkpoint()
    placed = path_templates(shapes)
    purity = placed.groupBy("host", "template").agg(*[F.sum(c).alias(c) for c in ("pages", "blocked", "allowed")]) \
        .select("host", "template", (_purity() > REJECTED).alias("_rejected"))
    verdicts = placed.join(purity, ["host", "template"]).select(
        F.col("host").alias("_host"), F.col("shape").alias("_shape"), F.col("template").alias("_template"), "_rejected") \
        .checkpoint()
    kept = [c for c in pages.columns if c not in made]
    judged = skew_safe_join(ruled, verdicts, ["_host", "_shape"], "left", spread_by=["_path"])
    return judged.select(*kept, F.col("_host").alias("host"), F.col("_path").alias("path"),
                         F.col("_rule.rule").alias("rule"), F.col("_template").alias("template"),
                         F.coalesce(known, F.when(F.col("_rejected"), "block").otherwise("allow")).alias("verdict"))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which web pages to take into the corpus, by their URLs."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict", "template")
