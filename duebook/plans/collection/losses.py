"""Roll rates of unpaid invoices between age buckets, and the bad-debt provision derived from them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    explode,
    greatest,
    inline,
    last_day,
    least,
    lit,
    struct,
    when,
)

from duebook.functions.dates import (
    DateOrColumn,
    as_date,
    days_between,
    month_start,
    month_sequence,
)
from duebook.functions.money import null_to_zero, ratio, sum_money
from duebook.operators.aging import bucket_names, age_bucket
from duebook.operators.settlements import invoice_settlements, sum_paid_before
from duebook.settings import DEFAULT_AS_OF, DEFAULT_RULES, Rules
from duebook.sources.ledger import Ledger
from duebook.sources.workspace import checkpoint

SETTLED = "settled"
DEFAULT_MONTHS = 23


def aging_roll_rates(
    spark: SparkSession,
    source: str,
    *,
    months: int = DEFAULT_MONTHS,
    as_of: datetime = DEFAULT_AS_OF,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute one-month transition rates from each age bucket, for the month ends before the cut-off month."""
    transitions = _aggregate_state_transitions(
        _aggregate_vintages(Ledger(spark, source), as_of),
        months,
        as_of,
        rules.age_edges,
    )
    from_state_total = F.sum("invoices").over(
        Window.partitionBy("month_end", "from_state")
    )
    return transitions.withColumn("roll_rate", ratio("invoices", from_state_total))


def expected_credit_loss(
    spark: SparkSession,
    source: str,
    *,
    months: int = DEFAULT_MONTHS,
    as_of: datetime = DEFAULT_AS_OF,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the provision per age bucket: unpaid exposure times the probability of reaching the oldest bucket."""
    vintages = checkpoint(_aggregate_vintages(Ledger(spark, source), as_of))
    # Safe to collect: there is only one row per pair of states.
    transitions = (
        _aggregate_state_transitions(vintages, months, as_of, rules.age_edges)
        .groupBy("from_state", "to_state")
        .sum("invoices")
        .collect()
    )
    loss_probabilities = compute_loss_probabilities(
        {(from_state, to_state): count for from_state, to_state, count in transitions},
        bucket_names(rules.age_edges),
    )
    probability_structs = (
        struct(lit(state).alias("age_state"), lit(p).alias("loss_chance"))
        for state, p in loss_probabilities.items()
    )
    exposures = vintages.groupBy(
        _get_state_on_day(as_of, rules.age_edges).alias("age_state")
    ).agg(F.sum("invoices").alias("invoices"), F.sum("unpaid").alias("exposure"))
    provisions = (
        spark.range(1)
        .select(inline(array(*probability_structs)))
        .join(exposures, "age_state", "left")
    )
    zero_filled = provisions.withColumns(
        {name: null_to_zero(name) for name in ("invoices", "exposure")}
    )
    return zero_filled.withColumn(
        "provision", col("exposure").cast("double") * col("loss_chance")
    )


def compute_loss_probabilities(
    transition_counts: Mapping[tuple[str, str], int], buckets: Sequence[str]
) -> dict[str, float]:
    """Return each bucket's probability of reaching the oldest bucket before settling, given the observed transitions.

    Invoices never move to a younger bucket, so the Markov chain is solved backwards from the oldest one.
    Self-transitions only delay the outcome and are ignored.
    """
    probabilities = {buckets[-1]: 1.0}
    for bucket in reversed(buckets[:-1]):
        exit_counts = {
            to_state: count
            for (from_state, to_state), count in sorted(transition_counts.items())
            if from_state == bucket != to_state
        }
        expected_losses = sum(
            count * probabilities.get(to_state, 0.0)
            for to_state, count in exit_counts.items()
        )
        probabilities[bucket] = (
            expected_losses / sum(exit_counts.values()) if exit_counts else 0.0
        )
    return {bucket: probabilities[bucket] for bucket in buckets}


def _aggregate_vintages(ledger: Ledger, as_of: datetime) -> DataFrame:
    """Aggregate invoices by invoice date and settlement date, the only columns that determine their state."""
    unpaid = col("amount") - sum_paid_before(as_of + timedelta(days=1))
    return (
        invoice_settlements(ledger)
        .groupBy("inv_day", "settled_day")
        .agg(
            F.count("*").alias("invoices"),
            sum_money("amount").alias("amount"),
            sum_money(unpaid).alias("unpaid"),
        )
    )


def _get_state_on_day(day: DateOrColumn, edges: Sequence[int]) -> Column:
    bucket = age_bucket(days_between("inv_day", day), edges)
    return when(col("settled_day") <= as_date(day), SETTLED).otherwise(bucket)


def _aggregate_state_transitions(
    vintages: DataFrame, months: int, as_of: datetime, edges: Sequence[int]
) -> DataFrame:
    start_date = greatest("inv_day", as_date(month_start(as_of, -months)))
    end_date = add_months(least("settled_day", as_date(as_of)), -1)
    month_end = last_day("month")
    next_month_end = last_day(add_months("month", 1))
    return (
        vintages.withColumn("month", explode(month_sequence(start_date, end_date)))
        .groupBy(
            month_end.alias("month_end"),
            _get_state_on_day(month_end, edges).alias("from_state"),
            _get_state_on_day(next_month_end, edges).alias("to_state"),
        )
        .agg(F.sum("invoices").alias("invoices"), F.sum("amount").alias("amount"))
    )
