"""Project the loan category distribution with a Markov chain of observed category transitions."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemetrics.operators.joins import join_null_safe
from lakemetrics.operators.loans import count_category_transitions
from lakemetrics.sources import datasets
from lakemetrics.sources.scratch import materialize


def category_mix_projection(snapshots: DataFrame, steps: int = 30) -> DataFrame:
    """Project the expected loans per category for ``steps`` runs after the latest snapshot.

    Counting transitions is the expensive part, and yields one rate per observed pair of
    categories. Each step then joins those rates to the previous step's distribution.
    """
    transitions = materialize(count_category_transitions(snapshots))
    rates = materialize(transition_rates(transitions))
    mixes = [materialize(latest_mix(transitions))]
    expected_loans = F.sum(F.col("rate") * F.col("expected_loans")).alias(
        "expected_loans"
    )
    for _ in range(steps):
        flows = join_null_safe(rates, mixes[-1], ["loan_category"])
        mix = flows.groupBy(F.col("target").alias("loan_category")).agg(expected_loans)
        mixes.append(materialize(mix))
    projections = (
        mix.select(F.lit(step).alias("step"), "*") for step, mix in enumerate(mixes)
    )
    return reduce(DataFrame.union, projections)


def latest_mix(transitions: DataFrame) -> DataFrame:
    """Return the latest snapshot's loan count per category, computed as inflows minus outflows."""
    inflows = transitions.filter(F.isnotnull("after")).select(
        "after.loan_category", "loans"
    )
    outflows = transitions.filter(F.isnotnull("before")).select(
        "before.loan_category", -F.col("loans")
    )
    net_loans = F.sum("loans").cast("double").alias("expected_loans")
    return inflows.union(outflows).groupBy("loan_category").agg(net_loans)


def transition_rates(transitions: DataFrame) -> DataFrame:
    """Return the one-run transition probability from each category to each ``target`` category.

    Self-transitions are included. A category with no observed outgoing transitions is treated as
    an absorbing state.
    """
    transitions = transitions.filter(F.isnotnull("after"))
    target_category = F.col("after.loan_category")
    observed = transitions.filter(F.isnotnull("before")).select(
        "before.loan_category", target_category.alias("target"), "loans"
    )
    pair_counts = (
        observed.union(transitions.select(target_category, target_category, F.lit(0)))
        .groupBy("loan_category", "target")
        .agg(F.sum("loans").alias("moved"))
    )
    totals = pair_counts.groupBy("loan_category").agg(F.sum("moved").alias("total"))
    rate = F.coalesce(F.try_divide("moved", "total"), F.lit(1.0)).alias("rate")
    return join_null_safe(pair_counts, totals, ["loan_category"]).select(
        "loan_category", "target", rate
    )


def category_mix_projection_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected loans per category over the next 30 runs."""
    return category_mix_projection(datasets.loan_snapshots(spark, data_dir))
