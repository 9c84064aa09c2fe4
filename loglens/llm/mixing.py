"""Mixing documents to target weights by soft domain membership.

A classifier trained on labelled text gives every document a probability for
each domain.  Projected-gradient least squares then finds non-negative document
rates whose expected tokens per domain match the targets.  Documents stay
distributed: each step needs only one sum for each domain.  Everything runs on
DataFrame functions and MLlib in the JVM.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.common import rows_with_text, stored


def domain_posteriors(docs: DataFrame, labelled: DataFrame, domains: list[str], text: str = "text",
                      label: str = "lang", max_labelled: int = 20_000, keep_text: bool = False) -> DataFrame:
    """Columns ``row``, ``doc``, ``tokens`` (words) and ``posterior`` (an array in the order of ``domains``).

    Words are what stands between white space.  A naive Bayes classifier over
    hashed words learns from hash samples of ``labelled``: each of ``domains`` has
    an equal part of about ``max_labelled`` rows and is weighted back to its share.
    A domain without labelled text gets probability 0; without any, all are equal.
    """
    clean = lambda df: df.withColumn("body", F.coalesce("body", F.lit("")))
    known = labelled.where(F.col(label).isin(domains)).select(F.col(label).alias("domain"), F.col(text).alias("body"))
    sizes = dict(known.groupBy("domain").count().collect())
    present = [d for d in domains if d in sizes]
    rows = clean(rows_with_text(docs, text, keep_text=False)) if not keep_text else clean(
        rows_with_text(docs, text).withColumn("body", F.col("doc")[text]))
    words = RegexTokenizer(inputCol="body", outputCol="words")
    if len(present) < 2:
        even = [F.lit(1.0 / len(domains) if not present else float(d in present)) for d in domains]
        return words.transform(rows).select("row", "doc", F.size("words").alias("tokens"), F.array(*even).alias("posterior"))
    shares = [min(1.0, max_labelled / len(present) / sizes[d]) for d in present]
    number = F.array_position(F.array(*map(F.lit, present)), F.col("domain")) - 1
    chance = F.pmod(F.xxhash64("body", F.monotonically_increasing_id()), F.lit(1 << 40)) / F.lit(float(1 << 40))
    sample = clean(known).withColumn("share", F.get(F.array(*map(F.lit, shares)), number.cast("int"))).where(
        chance < F.col("share")).select(number.cast("double").alias("label"), "body", (1 / F.col("share")).alias("times"))
    features = HashingTF(inputCol="words", outputCol="features", numFeatures=1 << 15)
    bayes = NaiveBayes(featuresCol="features", labelCol="label", probabilityCol="probability", weightCol="times")
    model = Pipeline(stages=[words, features, bayes]).fit(sample)
    found = vector_to_array("probability")
    posterior = F.array(*[found[present.index(d)] if d in present else F.lit(0.0) for d in domains])
    return model.transform(rows).select("row", "doc", F.size("words").alias("tokens"), posterior.alias("posterior"))


def _rate(steps: list[list[float]], least: float) -> Column:
    """A document's rate after the given steps from 1, kept at ``least`` or more."""
    if not steps:
        return F.lit(max(1.0, least))
    moves = F.array(*[F.array(*map(F.lit, step)) for step in steps])
    shift = lambda step: F.aggregate(F.zip_with("posterior", step, lambda p, s: p * s), F.lit(0.0), lambda a, x: a + x)
    return F.aggregate(moves, F.lit(1.0), lambda rate, step: F.greatest(F.lit(least), rate - shift(step)))


def mix_to_targets(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], text: str = "text",
                   label: str = "lang", least: float = 0.0, steps: int = 1_000, tolerance: float = 1e-4,
                   keep_text: bool = False) -> DataFrame:
    """Rates that bring the expected tokens of each domain to its target share.

    Returns ``doc`` (a struct of the input columns), ``tokens``, ``posterior``,
    ``rate`` and ``copies`` (the rate rounded up or down by a hash, so that the
    expected number of copies is the rate).  The total stays that of the input;
    with ``least`` over 0 no rate falls below it and the total grows until the
    targets can be met.  Domains without text cannot be filled: the others then
    come as close as least squares allow.  Null and empty texts get rates too.  The
    fit goes on until each target is met within ``tolerance`` of all tokens or no
    step comes closer, and fails if ``steps`` are not enough.
    """
    domains = list(targets)
    weights = [targets[d] / sum(targets.values()) for d in domains]
    rows = stored(domain_posteriors(docs, labelled, domains, text, label, keep_text=keep_text), "posteriors")
    narrow = rows.select("tokens", "posterior")

    def totals(moves: list[list[float]]) -> list[float]:
        rate = _rate(moves, least)
        return [x or 0.0 for x in narrow.select((rate * F.col("tokens")).alias("w"), "posterior").agg(
            *[F.sum(F.col("w") * F.col("posterior")[i]) for i in range(len(domains))]).first()]

    start = totals([])
    whole = sum(start)
    if least > 0:
        whole = max([whole, *[least * s / w for s, w in zip(start, weights) if w > 0]])
    goal, moves, now = [w * whole for w in weights], [], start
    error = lambda: sum((a - b) ** 2 / s for a, b, s in zip(now, goal, start) if s > 0)
    left, last = error(), float("inf")
    while left < 0.999 * last and any(abs(a - b) > tolerance * whole for a, b, s in zip(now, goal, start) if s > 0):
        if len(moves) == steps:
            raise RuntimeError(f"the rates did not settle within {steps} steps")
        # The gradient of the squared error, scaled by each domain's tokens: a step of 1 cannot overshoot.
        moves.append([(a - b) / s if s > 0 else 0.0 for a, b, s in zip(now, goal, start)])
        now = totals(moves)
        left, last = error(), left
    chance = F.pmod(F.xxhash64("row", F.lit(5)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    rated = rows.withColumn("rate", _rate(moves, least))
    return rated.select("doc", "tokens", "posterior", "rate",
                        (F.floor("rate") + (chance < F.col("rate") - F.floor("rate")).cast("int")).alias("copies"))


def mixed_documents(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], text: str = "text",
                    label: str = "lang", least: float = 1.0) -> DataFrame:
    """The input with each row repeated as often as its rate asks; by default none is lost."""
    mixed = mix_to_targets(docs, labelled, targets, text, label, least, keep_text=True)
    return mixed.where("copies > 0").select("doc", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("doc.*")
