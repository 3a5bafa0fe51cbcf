"""How likely each tender is to draw a single bid, learned from other tenders' outcomes."""

from __future__ import annotations

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlens.operators.model import left_join_present_key
from tenderlens.plans.tables import Tables

# Tenders are dealt into parts; a part is judged by what the other parts show.
PARTS = 4
TRAITS = ("org_id", "tender_type", "tender_category", "product_category", "location")
FIGURES = ("emd_inr", "tender_fee_inr", "bid_window_days")
# Known outcomes of each kind that the other parts need before a model is fitted to them.
LEAST_OUTCOMES = 100
# Every rate starts from this many tenders with the overall share of single bids.
PRIOR_TENDERS = 2
# A split must explain this much over all its tenders (in bits): more than the best of many meaningless splits does.
SPLIT_BITS = 30.0


def known_outcomes(awards: DataFrame) -> DataFrame:
    """Whether any award of a tender had a single bid; NULL where no award tells."""
    return awards.where("tender_id <> ''").groupBy("tender_id").agg(F.max("f_single_bid").alias("single_bid"))


def _count_by_part(of_part: Column) -> Column:
    """For each part, its known outcomes and the single bids among them."""
    return F.array(*[F.struct(F.count_if((of_part == p) & F.col("single_bid").isNotNull()).alias("n"),
                              F.count_if((of_part == p) & F.col("single_bid")).alias("single")) for p in range(PARTS)])


def _rate(counts: Column, hidden: tuple[Column, ...], share: Column) -> Column:
    """The rate of single bids over all parts but the hidden ones, drawn to ``share`` where few outcomes are known."""
    def seen(field: str) -> Column:
        return sum((F.when(~F.lit(p).isin(*hidden), F.coalesce(counts[p][field], F.lit(0))).otherwise(0) for p in range(PARTS)), F.lit(0))

    return (seen("single") + PRIOR_TENDERS * share) / (seen("n") + PRIOR_TENDERS)


def forecast_single_bids(t: Tables) -> DataFrame:
    """Each tender's chance of a single bid, from what its notice says before bids close, and its outcome where known.

    A decision tree per part of the tenders is fitted to the other parts.  It sees deposits, fees, bid windows, and how often
    the tender's buyer, type, categories and place drew single bids.  These rates leave out the part being judged and, while
    fitting, also the fitted tender's own, so no outcome has a say in its own tender's chance.  With too few known outcomes,
    the chance is the share of single bids among all other tenders; it is NULL if there are none.
    """
    tenders = (t.notices.select("internal_id").join(t.fact_tender.select("internal_id", "tender_id", *TRAITS, *FIGURES), "internal_id")
               .join(known_outcomes(t.flag_award), "tender_id", "left")
               .withColumn("part", F.pmod(F.xxhash64("tender_id"), F.lit(PARTS)).cast("int")).checkpoint())
    counts = tenders.agg(_count_by_part(F.col("part")).alias("c")).first()["c"]
    overall = F.array(*[F.struct(F.lit(c["n"]).alias("n"), F.lit(c["single"]).alias("single")) for c in counts])
    seen = tenders
    for trait in TRAITS:
        rates = tenders.where(F.col(trait).isNotNull()).groupBy(F.col(trait).alias("of")).agg(_count_by_part(F.col("part")).alias(f"of_{trait}"))
        seen = left_join_present_key(seen, rates, F.col(trait), "of", "internal_id")
    seen = seen.select("tender_id", "single_bid", "part", *[F.coalesce(F.col(c).cast("double"), F.lit(-1.0)).alias(c) for c in FIGURES],
                       *[f"of_{trait}" for trait in TRAITS]).checkpoint()

    total, single = (sum(c[k] for c in counts) for k in ("n", "single"))
    known = F.col("single_bid").isNotNull().cast("int")
    own = F.coalesce(F.col("single_bid").cast("int"), F.lit(0))
    plain = F.when(F.lit(total) > known, (F.lit(single) - own + 0.5) / (F.lit(total) - known + 1))
    columns = [*FIGURES, *[f"rate_{trait}" for trait in TRAITS]]
    judged = []
    for p in range(PARTS):
        n = total - counts[p]["n"]
        n_single = single - counts[p]["single"]
        part = seen.where(F.col("part") == p)
        if min(n_single, n - n_single) < LEAST_OUTCOMES:
            judged.append(part.select("tender_id", "single_bid", plain.alias("chance")))
            continue

        # A fitted tender's own part is hidden too; for the judged part, both are the same.
        hidden = (F.lit(p), F.col("part"))
        share = _rate(overall, hidden, F.lit(n_single / n))
        rated = VectorAssembler(inputCols=columns, outputCol="features").transform(
            seen.withColumns({f"rate_{trait}": _rate(F.col(f"of_{trait}"), hidden, share) for trait in TRAITS}))
        tree = DecisionTreeClassifier(labelCol="label", impurity="entropy", maxDepth=4, seed=1, minInfoGain=SPLIT_BITS / n,
                                      minInstancesPerNode=20)
        fitted = tree.fit(rated.where((F.col("part") != p) & F.col("single_bid").isNotNull())
                          .select("features", F.col("single_bid").cast("double").alias("label")))
        leaf = vector_to_array("rawPrediction")
        chance = (leaf[1] + PRIOR_TENDERS * n_single / n) / (leaf[0] + leaf[1] + PRIOR_TENDERS)
        judged.append(fitted.transform(rated.where(F.col("part") == p)).select("tender_id", "single_bid", chance.alias("chance")))
    result = judged[0]
    for more in judged[1:]:
        result = result.unionByName(more)
    return result
