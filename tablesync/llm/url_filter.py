"""Allow or block web pages by their address: rules first, a trained classifier for the rest."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm.tables import kept, new_folder, read

#: Rules of host and path; the longest that fits a url decides.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: Characters in an n-gram, and the number of hashed features.
GRAM, FEATURES = 4, 1 << 14
#: Most labelled urls that the classifier is fitted on, chosen by hash.
TRAINING_URLS = 10_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path as they stand in the url; empty if it is null or has no ``://``."""
    rest = F.when(F.locate("://", url) > 0, F.substr(url, F.locate("://", url) + F.lit(3)))
    rest = F.regexp_extract(F.coalesce(rest, F.lit("")), r"^[^?#]*", 0)
    host = F.regexp_extract(rest, r"^[^/]*", 0)
    return F.translate(host, _UPPER, _LOWER), F.substr(rest, F.length(host) + F.lit(1))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule whose domain holds ``host`` and whose path begins ``path``; else null."""
    fitting = []
    for rule in sorted(rules, key=len, reverse=True):
        domain, slash, start = rule.partition("/")
        of_domain = (host == domain) | host.endswith(f".{domain}")
        fitting.append(F.when(of_domain & path.startswith(slash + start), F.lit(rule)))
    return F.coalesce(*fitting, F.lit(None).cast("string"))


def _grams(host: Column, path: Column) -> Column:
    """Character n-grams of host and path with marked ends; those of the path are told apart."""

    def of(text: Column, mark: str) -> Column:
        letters = F.split(F.concat(F.lit("^"), text, F.lit("$")), "")
        places = F.sequence(F.lit(1), F.greatest(F.size(letters) - GRAM + 1, F.lit(1)))
        return F.transform(places, lambda i: F.concat(F.lit(mark), F.array_join(F.slice(letters, i, GRAM), "")))

    return F.concat(of(host, "h"), of(path, "p"))


def fitted(labelled: DataFrame) -> PipelineModel | None:
    """A classifier of urls from ``host``, ``path`` and ``label`` (1.0: block); null where a class is missing."""
    sample = kept(labelled.orderBy(F.xxhash64("host", "path"), "host", "path").limit(TRAINING_URLS))
    if sample.select("label").distinct().count() < 2:
        return None
    grams = HashingTF(inputCol="grams", outputCol="features", numFeatures=FEATURES, binary=True)
    regression = LogisticRegression(regParam=0.01, maxIter=30)
    model = Pipeline(stages=[grams, regression]).fit(sample.select("label", _grams(F.col("host"), F.col("path")).alias("grams")))
    # A fitted model holds its session, which can't be sent to tasks once it has observed metrics; a stored one doesn't.
    stored = new_folder(labelled.sparkSession, "url-model")
    model.save(stored)
    return PipelineModel.load(stored)


def judged(pages: DataFrame, rules: dict[str, str], labelled: DataFrame | None = None) -> DataFrame:
    """Allow or block for every page.

    ``pages`` needs ``page_id`` and ``url``; other columns are ignored. Returns ``page_id``,
    ``host``, ``path``, ``rule`` (the deciding one, else null), ``verdict`` and
    ``block_chance`` (of the classifier). ``labelled`` is a small table of ``url`` and ``label``
    (1.0: block). Without it, the distinct addresses that the rules decide are the labelled
    ones. A url that is null or has no host has empty parts, fits no rule and is classified
    like any other. If there are no labels of both kinds, undecided pages are allowed.
    """

    def parts(table: DataFrame, *others: str) -> DataFrame:
        host, path = host_and_path(F.col("url"))
        return table.select(*others, host.alias("host"), path.alias("path"))

    decided = F.create_map(*(F.lit(x) for rule in rules.items() for x in rule)).cast("map<string, string>")
    rows = parts(pages, "page_id").withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    if labelled is None:
        label = (decided[F.col("rule")] == "block").cast("double").alias("label")
        model = fitted(rows.where("rule IS NOT NULL").select("host", "path", label).distinct())
    else:
        model = fitted(parts(labelled.where("label IS NOT NULL"), "label"))
    if model is None:
        rows = rows.withColumn("block_chance", F.lit(0.0))
    else:
        rows = model.transform(rows.withColumn("grams", _grams(F.col("host"), F.col("path"))))
        rows = rows.withColumn("block_chance", vector_to_array("probability")[1])
    learned = F.when(F.col("block_chance") >= 0.5, "block").otherwise("allow")
    return rows.select("page_id", "host", "path", "rule", F.coalesce(decided[F.col("rule")], learned).alias("verdict"), "block_chance")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block for every page of a data set."""
    return judged(read(spark, folder, "pages"), RULES)
