"""Document quality from the text and from where it was published.

A naive Bayes comparison of binned text measures gives the evidence of each
document. Sites add a prior: the mean quality of a host is shrunk toward the
global mean, and that of a path toward its host, the more the fewer documents
there are. The strength of the shrinkage is estimated from how much sites
really differ (empirical Bayes), all by grouped aggregation.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.llm.saving import saver

SIGNS = "#*$%&|<>!~^=_{}[]\\@+/"
BINS = 40
MEASURES = 5


@dataclass(frozen=True)
class SiteQualityModel:
    """Log-likelihood ratios by measure and bin, the class prior, and the record of the sites.

    ``sites`` has one row per host and path with the documents and the sum of
    their chances, of the path and of its host. ``overall`` is the mean chance,
    and the strengths say how many documents the prior above weighs.
    """

    evidence: list[list[float]]
    prior: float
    sites: DataFrame | None = None
    overall: float = 0.5
    host_strength: float = 1.0
    path_strength: float = 1.0

    def chance(self, prior: Column) -> Column:
        """The chance of good quality from a row's ``bins`` and a prior."""
        return 1 / (1 + F.exp(-_evidence(F.col("bins"), self.evidence) - _log_odds(prior)))


def _bins(text: Column) -> Column:
    """The text's measures as bin numbers: signs, capitals, distinct words by length, and word length."""
    text = F.coalesce(text, F.lit(""))
    length = F.greatest(F.length(text), F.lit(1))

    def share(chars: str, scale: int) -> Column:
        return F.least(F.floor((F.length(text) - F.length(F.translate(text, chars, ""))) / length * scale), F.lit(9))

    def of_words(words: Column) -> Column:
        size = F.size(words)
        distinct = F.least(F.floor(F.size(F.array_distinct(words)) / size * 10), F.lit(9))
        long = F.least(F.floor(F.log10(size)), F.lit(3))
        return F.array(distinct * 4 + long, F.least(F.floor(length / size), F.lit(BINS - 1)), distinct)

    words = F.element_at(F.transform(F.array(F.split(text, r"\s+")), of_words), 1)
    return F.concat(F.array(share(SIGNS, 40), share(string.ascii_uppercase, 20)), words).cast("array<int>")


def _log_odds(p: Column) -> Column:
    p = F.greatest(F.least(p, F.lit(1 - 1e-6)), F.lit(1e-6))
    return F.log(p / (1 - p))


def _evidence(bins: Column, table: list[list[float]]) -> Column:
    terms = [
        F.element_at(F.array(*[F.lit(x) for x in row]), F.element_at(bins, i + 1) + 1) for i, row in enumerate(table)
    ]
    return sum(terms, F.lit(0.0))


def _place(column: str | None) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit("")) if column else F.lit("")


def _shrunk(good: str, n: str, prior: Column, strength: float, own: Column | float = 0.0) -> Column:
    """A group's mean chance drawn toward a prior; with a document's ``own`` chance, that of the others in it."""
    others = F.col(n) - (0 if isinstance(own, float) else 1)
    return (F.greatest(F.col(good) - own, F.lit(0.0)) + strength * prior) / (others + strength)


def _shrinkage(groups: DataFrame, mean: Column) -> float:
    """How many documents a group's prior weighs: the variance within groups over the variance between them.

    ``groups`` has n and good (the sum of chances); moments are weighted by n.
    """
    rate = F.col("good") / F.col("n")
    row = groups.agg(
        F.sum("n").alias("n"),
        F.count("*").alias("groups"),
        F.sum(F.col("n") * (rate - mean) ** 2).alias("spread"),
        F.sum(F.col("n") * mean * (1 - mean)).alias("within"),
    ).first()
    within = row["within"] / row["n"]
    between = max((row["spread"] - row["groups"] * within) / row["n"], 1e-4)
    return max(within / between, 1.0)


def fit(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
    path_col: str | None = "lang",
    label_col: str = "quality",
) -> SiteQualityModel:
    """Learn the evidence from labelled documents and the site priors from all of them.

    ``labels`` has the id and a 0/1 label (rows with a null in either are left
    out). Sites take in every document's chance of being good, labelled or
    not; null hosts and paths form a site of their own. Without both labels
    the evidence is flat and every site has an even prior.
    """
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        _place(host_col).alias("host"),
        _place(path_col).alias("path"),
        _bins(F.col(text_col)).alias("bins"),
    )
    known = labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).cast("int").alias("label"))
    known = known.filter(F.col("label").isin(0, 1))
    counts = (
        rows.join(known, "doc_id")
        # The outer form, as the other one would add a filter that measures every text twice.
        .select("label", F.posexplode_outer("bins").alias("measure", "bin"))
        .groupBy("label", "measure", "bin")
        .count()
        .collect()
    )  # at most labels x measures x bins rows
    totals = [sum(r["count"] for r in counts if r["label"] == i and r["measure"] == 0) for i in (0, 1)]
    if not all(totals):
        return SiteQualityModel([], 0.5)
    tally = [[[1.0, 1.0] for _ in range(BINS)] for _ in range(MEASURES)]
    for r in counts:
        tally[r["measure"]][r["bin"]][r["label"]] += r["count"]
    evidence = [
        [math.log(good / (totals[1] + BINS)) - math.log(bad / (totals[0] + BINS)) for bad, good in row]
        for row in tally
    ]
    prior = totals[1] / sum(totals)
    model = SiteQualityModel(evidence, prior)
    paths = rows.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum(model.chance(F.lit(prior))).alias("good"))
    paths = saver(docs.sparkSession, "site-record")(paths, "paths")
    overall = paths.agg(F.sum("good") / F.sum("n")).first()[0]
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    host_strength = _shrinkage(hosts, F.lit(overall))
    sites = paths.join(hosts.toDF("host", "host_n", "host_good"), "host")
    host_prior = _shrunk("host_good", "host_n", F.lit(overall), host_strength)
    path_strength = _shrinkage(sites.withColumn("host_prior", host_prior), F.col("host_prior"))
    return SiteQualityModel(evidence, prior, sites, overall, host_strength, path_strength)


def score(
    docs: DataFrame,
    model: SiteQualityModel,
    text_col: str = "text",
    host_col: str = "source",
    path_col: str | None = "lang",
    threshold: float = 0.5,
) -> DataFrame:
    """Every document row as ``document`` (all its columns), its site's prior, its ``score`` and whether it is ``kept``.

    The score is the chance of good quality given the text's evidence and the
    site's prior. The prior rests on the site's other documents, since the
    text's own evidence counts already: ``docs`` are those that the model was
    fitted on, and each repeated row counts as a document. Texts without a word (null, empty, only spaces) score 0.
    Keeping the row in one struct leaves columns of any name as they are.
    """
    rows = docs.select(
        F.struct("*").alias("document"),
        _place(host_col).alias("host"),
        _place(path_col).alias("path"),
        _bins(F.col(text_col)).alias("bins"),
        F.coalesce(F.col(text_col).rlike(r"\S"), F.lit(False)).alias("has_word"),
    )
    if model.sites is None:
        rows = rows.withColumn("site_prior", F.lit(model.prior))
    else:
        own = model.chance(F.lit(model.prior))
        host_prior = _shrunk("host_good", "host_n", F.lit(model.overall), model.host_strength, own)
        site_prior = _shrunk("good", "n", host_prior, model.path_strength, own)
        rows = rows.join(model.sites, ["host", "path"], "left")
        rows = rows.withColumn("site_prior", F.coalesce(site_prior, F.lit(model.overall)))
    chance = model.chance(F.col("site_prior"))
    return rows.select("document", "site_prior", F.when(F.col("has_word"), chance).otherwise(0.0).alias("score")).select(
        "*", (F.col("score") >= threshold).alias("kept")
    )
