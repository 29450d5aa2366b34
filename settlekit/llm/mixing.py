"""Mixing documents to target weights of domains that a classifier assigns softly, in SQL functions and Spark ML."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Tokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from settlekit.llm.storage import settled, written
from settlekit.sources.tables import read_table

DOMAINS = ("good", "poor", "toxic")
# Share of the mixed corpus' tokens for each domain.
TARGETS = (0.86, 0.10, 0.04)


def label_domain() -> Column:
    """Domain number of a labelled document; null if a label that decides is missing."""
    return F.when(F.col("toxic") == 1, 2.0).when(F.col("quality") == 0, 1.0).when((F.col("toxic") == 0) & (F.col("quality") == 1), 0.0)


def train_classifier(docs: DataFrame, labels: DataFrame, rows: int = 5000) -> PipelineModel | None:
    """Logistic regression on the words of about ``rows`` labelled documents, chosen by a hash of doc_id.

    None if fewer than two domains are labelled.
    """
    known = labels.select("doc_id", label_domain().alias("_domain")).where("_domain is not null")
    share = min(1.0, rows / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    sample = settled(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("_text")).join(chosen, "doc_id"))
    if sample.select("_domain").distinct().count() < 2:
        return None
    steps = [
        Tokenizer(inputCol="_text", outputCol="_words"),
        HashingTF(inputCol="_words", outputCol="_counts", numFeatures=1 << 16, binary=True),
        LogisticRegression(featuresCol="_counts", labelCol="_domain", predictionCol="_best", rawPredictionCol="_raw",
                           probabilityCol="_domains", regParam=0.01, maxIter=25, standardization=False, family="multinomial"),
    ]
    return Pipeline(stages=steps).fit(sample)


def with_posteriors(docs: DataFrame, classifier: PipelineModel | None) -> DataFrame:
    """Add _tokens (words of the text), _domains (probability of each domain) and _chance (0 to 1, by a hash of doc_id and text)."""
    texts = docs.withColumns({
        "_text": F.coalesce("text", F.lit("")), "_chance": F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 20)) / (1 << 20)})
    if classifier is None:
        return texts.withColumns({"_tokens": F.size(F.split("_text", r"\s")), "_domains": F.array(
            F.lit(1.0), *[F.lit(0.0)] * (len(DOMAINS) - 1))}).drop("_text")
    found = classifier.transform(texts)
    spread = F.concat(vector_to_array("_domains"), F.array_repeat(F.lit(0.0), len(DOMAINS)))
    return found.withColumns({"_tokens": F.size("_words"), "_domains": F.slice(spread, 1, len(DOMAINS))}).drop(
        "_text", "_words", "_counts", "_raw", "_best")


def rate(steps: list[list[float]]) -> Column:
    """A document's rate: 1, moved against each step as far as its domains take part in it, never below 0."""
    if not steps:
        return F.lit(1.0)

    def dot(step: Column) -> Column:
        parts = [F.get("_domains", F.lit(k)) * F.get(step, F.lit(k)) for k in range(len(DOMAINS))]
        return reduce(add, parts)

    return F.aggregate(F.array(*(F.array(*map(F.lit, g)) for g in steps)), F.lit(1.0), lambda r, g: F.greatest(F.lit(0.0), r - dot(g)))


def fit_steps(posteriors: DataFrame, targets: tuple[float, ...] = TARGETS, surplus: float = 1.1, rounds: int = 40,
              tolerance: float = 1e-4) -> list[list[float]]:
    """Projected-gradient least squares for the rates whose expected domain tokens meet the targets.

    The corpus size aimed at gives the first domain ``surplus`` times the tokens it has, so that its documents stay.
    Errors count relative to a domain's tokens, with which a step of 1 always converges. Each
    round is one sum over all documents; a rate depends on its document and the rounds so far, so
    no rates are stored. ``posteriors`` has _tokens and _domains.
    """
    def totals(steps: list[list[float]]) -> list[float]:
        weight = F.col("_tokens") * rate(steps)
        row = posteriors.select(weight.alias("w"), "_domains").agg(
            *(F.sum(F.col("w") * F.get("_domains", F.lit(k))) for k in range(len(DOMAINS)))).first()
        return [x or 0.0 for x in row]

    start = totals([])
    if not start[0]:
        return []
    size = surplus * start[0] / targets[0]
    aims = [t * size if s > 0 else 0.0 for t, s in zip(targets, start)]
    steps: list[list[float]] = []
    now = start
    while len(steps) < rounds and max(abs(n - a) for n, a in zip(now, aims)) > tolerance * size:
        steps.append([(n - a) / s if s > 0 else 0.0 for n, a, s in zip(now, aims, start)])
        now = totals(steps)
    return steps


def rated(posteriors: DataFrame, targets: tuple[float, ...] = TARGETS) -> DataFrame:
    """Add _rate and _copies to the result of ``with_posteriors``.

    The rows are written once, so no text is classified again; each fitting round reads back only
    their _tokens and _domains. _copies is the rate rounded up or down by _chance.
    """
    known = written(posteriors, "domains")
    with_rate = known.withColumn("_rate", rate(fit_steps(known.select("_tokens", "_domains"), targets)))
    return with_rate.withColumn("_copies", F.floor(F.col("_rate") + F.col("_chance")).cast("int"))


def mixed(docs: DataFrame, labels: DataFrame, targets: tuple[float, ...] = TARGETS) -> DataFrame:
    """``docs`` with each row repeated, or left out, so that the domains' tokens meet the targets.

    The domains are learned from ``labels`` (doc_id, quality, toxic). Columns are those of ``docs``, whatever
    their names; null texts count as empty. Repeated rows get equal rates and copies.
    """
    rows = docs.select("doc_id", "text", F.struct("*").alias("_row"))
    copies = rated(with_posteriors(rows, train_classifier(docs, labels)).drop("doc_id", "text"), targets)
    return copies.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.col("_copies")))).where("_copy > 0").select("_row.*")


def document_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Domain probabilities, rate and number of copies of every document in the target mixture."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    classifier = train_classifier(docs, read_table(spark, data_dir, "labels"))
    return rated(with_posteriors(docs, classifier).drop("text")).select(
        "doc_id", F.col("_tokens").cast("long").alias("tokens"),
        *(F.get("_domains", F.lit(k)).alias(d) for k, d in enumerate(DOMAINS)),
        F.col("_rate").alias("rate"), F.col("_copies").alias("copies"))
