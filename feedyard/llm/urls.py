"""URL filters: a list of host and path rules, extended by association rules mined from labelled URLs.

FP-growth finds the combinations of URL tokens that come with one label often enough (support) and
reliably enough (confidence).  An inverted index finds the mined rules that a URL can satisfy: each rule
is listed under its rarest token only, and a URL that has this token is checked for the others.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.llm.columns import ascii_lower
from feedyard.session import fresh_dir
from feedyard.sources.tables import read_table

#: (verdict, host, path): a rule covers its host and all subdomains, on paths that start with its path.
RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased."""
    return ascii_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def list_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest listed rule that covers a URL, as (length, rule, verdict), or null."""
    covered = [
        F.when(
            ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(rule_path),
            F.struct(
                F.lit(len(rule_host + rule_path)).alias("length"),
                F.lit(rule_host + rule_path).alias("rule"),
                F.lit(verdict).alias("verdict"),
            ),
        )
        for verdict, rule_host, rule_path in rules
    ]
    return F.array_max(F.array(*covered))


def url_tokens(url: Column) -> Column:
    """The distinct runs of letters and digits of a URL, lower-cased."""
    return F.array_distinct(F.array_remove(F.split(ascii_lower(url), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), ""))


def covers(tokens: str) -> Column:
    """Whether a URL's tokens hold one of each group of tokens that a rule needs."""
    return F.forall("needs", lambda group: F.arrays_overlap(group, F.col(tokens)))


def token_groups(labelled: DataFrame, least: int) -> DataFrame:
    """Tokens that ``least`` rows or more hold; those that the very same rows hold form one group.

    Returned per group: ``item`` (its first token by name), ``group`` (all of them), ``freq`` (rows) and
    ``backing`` (rows per verdict).  Two hashes over all their rows tell whether tokens have the same ones.
    """
    rows = labelled.select(
        "verdict", F.xxhash64("id", "content").alias("rows"), F.xxhash64("content", "id").alias("same"), F.explode("tokens").alias("token")
    )
    row_set = [F.bit_xor("rows").alias("rows"), F.bit_xor("same").alias("same")]
    return (
        rows.groupBy("token", "verdict").agg(F.count("*").alias("backed"), *row_set)
        .groupBy("token").agg(F.sum("backed").alias("freq"), F.collect_list(F.struct("verdict", "backed")).alias("backing"), *row_set)
        .where(F.col("freq") >= least)
        .groupBy("freq", "rows", "same")
        .agg(F.min("token").alias("item"), F.collect_list("token").alias("group"), F.first("backing").alias("backing"))
        .drop("rows", "same")
    )


def mine_rules(labelled: DataFrame, min_support: float = 0.01, min_confidence: float = 0.8, min_rows: int = 20) -> DataFrame:
    """Rules ``needs -> mined`` from rows of (``id``, ``content``, ``tokens``, ``verdict``): with ``confidence``,
    ``support`` and ``anchor``, a token of the rule's rarest group; a rule is listed under each of these.

    A rule holds for ``min_rows`` labelled rows at least (for all, if they are fewer), and for the share ``min_support``
    of them.  Combinations of all lengths and all tokens are mined, save those that can never be a URL's best rule:
    tokens of the same rows count as one, and tokens that all rows or only rows of one verdict hold stay alone, as
    nothing added to them makes a better rule.  Many other tokens that most URLs share still multiply the
    combinations.  Without labelled rows there are no rules.
    """
    spark = labelled.sparkSession
    count = labelled.count()
    least = max(1, min(count, math.ceil(max(min_rows, min_support * count))))
    out = fresh_dir(spark, "url-tokens")
    token_groups(labelled, least).write.parquet(out)
    groups = spark.read.parquet(out)
    single = groups.select(F.array("group").alias("needs"), F.col("group").alias("anchors"), "freq", F.inline("backing")).select(
        "needs", "anchors", F.col("verdict").alias("mined"), (F.col("backed") / F.col("freq")).alias("confidence"), (F.col("backed") / count).alias("support")
    )
    mixed = groups.where((F.size("backing") > 1) & (F.col("freq") < count)).select("item", F.explode("group").alias("token"))
    items = (
        labelled.select("id", "content", "verdict", F.explode_outer("tokens").alias("token"))
        .join(F.broadcast(mixed), "token", "left")
        .groupBy("id", "content", "verdict").agg(F.collect_set("item").alias("items"))
        .select(F.concat("items", F.array(F.concat(F.lit("="), "verdict"))).alias("items"))  # no token holds an equals sign
    )
    # Half a row less, so that rounding never asks for one more.
    model = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / max(count, 1), minConfidence=min_confidence).fit(items)
    verdict = F.get("consequent", F.lit(0))
    combined = (
        model.associationRules.where(verdict.startswith("=") & (F.size("antecedent") > 1) & ~F.exists("antecedent", lambda t: t.startswith("=")))
        .select("antecedent", F.expr("substring(consequent[0], 2)").alias("mined"), "confidence", "support", F.explode("antecedent").alias("item"))
        .join(F.broadcast(groups), "item")
        .groupBy("antecedent", "mined", "confidence", "support")
        .agg(F.collect_list("group").alias("needs"), F.min_by("group", F.struct("freq", "item")).alias("anchors"))
        .select("needs", "anchors", "mined", "confidence", "support")
    )
    return (
        single.where((F.col("confidence") >= min_confidence) & (F.col("support") * count >= least - 0.5)).unionByName(combined)
        .select(F.explode("anchors").alias("anchor"), "needs", "mined", "confidence", "support")
    )


def filter_urls(
    pages: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    rules: list[tuple[str, str, str]] = RULES,
    min_support: float = 0.01,
    min_confidence: float = 0.8,
    min_rows: int = 20,
    otherwise: str = "allow",
) -> DataFrame:
    """One row per row of ``pages``: its id, ``host``, ``path``, the listed ``rule`` (or null) and the ``verdict``.

    URLs that a listed rule covers are the labelled ones; their token combinations judge the others, the
    most confident mined rule first, and ``otherwise`` holds where none applies.  A URL without ``://`` has
    an empty host and path, and so has a null URL; repeated rows are judged alike.  Also returned: ``confidence`` of the mined rule, null where none was used.
    """
    spark = pages.sparkSession
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    judged = (
        pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"))
        .groupBy("id", "url")
        .agg(F.count("*").alias("copies"))
        .select(
            "id",
            F.xxhash64("url").alias("content"),
            "copies",
            host.alias("host"),
            path.alias("path"),
            url_tokens(F.col("url")).alias("tokens"),
        )
        .withColumn("listed", list_rule(F.col("host"), F.col("path"), rules))
    )
    out = fresh_dir(spark, "urls")
    judged.write.parquet(out)
    judged = spark.read.schema(judged.schema).parquet(out)
    labelled = judged.where("listed is not null").select("id", "content", "tokens", "listed.verdict")
    mined = fresh_dir(spark, "url-rules")
    mine_rules(labelled, min_support, min_confidence, min_rows).write.parquet(mined)
    index = spark.read.parquet(mined)  # as a table its size is known, so only a small one is broadcast
    document = ["id", "content", "host", "path", "copies", "listed"]
    matched = (
        judged.select(*document, "tokens", F.explode_outer(F.when(F.col("listed").isNull(), F.col("tokens"))).alias("anchor"))
        .join(index, "anchor", "left")
        .withColumn("fits", covers("tokens"))
        .groupBy(*document)
        .agg(F.max(F.when(F.col("fits"), F.struct("confidence", "support", "mined"))).alias("best"))
    )
    return matched.select(
        F.col("id").alias(id_col),
        F.coalesce("host", F.lit("")).alias("host"),
        "path",
        "listed.rule",
        F.coalesce("listed.verdict", "best.mined", F.lit(otherwise)).alias("verdict"),
        "best.confidence",
        F.explode(F.sequence(F.lit(1).cast("bigint"), "copies")).alias("copy"),
    ).drop("copy")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked."""
    return filter_urls(read_table(spark, root, "pages"))
