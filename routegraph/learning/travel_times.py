"""Estimate travel times for links and planned routes from end-to-end trip durations.

The model is ``duration = (overhead + sum of leg times) * departure hour factor``. A leg's time is
a function of its weight (a curve shared by all links) multiplied by a per-link factor.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import exp

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    log,
    median,
    percentile,
    percentile_approx,
    pmod,
    sqrt,
    weekday,
    when,
)

from routegraph.functions.scalars import to_utc_date, to_epoch_hour
from routegraph.learning.calibration import compute_gram_matrix
from routegraph.operators.edges import EDGE_KEY, cheapest_edges
from routegraph.operators.walks import priced_legs
from routegraph.plans.joins import join_endpoints, skew_join, union_all
from routegraph.plans.scratch import checkpoint
from routegraph.sources.tables import materialize_table

# 24 weekday hours, then 24 weekend hours, then one slot for an unknown departure time.
N_SLOTS = 49
# Trips that deviate from the expected duration by more than this factor are treated as measurement errors.
OUTLIER_FACTOR = 3.0
CURVE_PASSES = 3
# Pseudo-counts that shrink factors towards 1, as if this many typical trips had also been observed.
SLOT_PRIOR_TRIPS = 5.0
LINK_PRIOR_TRIPS = 0.3
# Extra weight for a trip that traverses a link, relative to one that only visits one of its endpoints.
OWN_LINK_WEIGHT = 2.0
MIN_TRIP_SECONDS = 1.0

_CURVE_TERMS = ("n_legs", "root_cost", "cost")


def _build_leg_terms() -> list[Column]:
    """Return one leg's contribution to each of ``_CURVE_TERMS``."""
    return [lit(1), sqrt("weight"), col("weight")]


def _deterministic_sum(value: Column) -> Column:
    """Sum as decimals so that, unlike a sum of doubles, the result does not depend on row order."""
    return F.sum(value.cast("decimal(28,6)")).cast("double")


def _linear_combination(coefficients: np.ndarray, terms: list[Column]) -> Column:
    return sum(
        float(coefficient) * term
        for coefficient, term in zip(coefficients, terms, strict=True)
    )


def _is_complete_trip() -> Column:
    """Aggregate a trip's ``priced_legs`` to check that it has legs and that each matches an edge."""
    return count("weight") == count("*")


def _get_time_slot(started_at: Column) -> Column:
    is_weekend = weekday(to_utc_date(started_at)) >= 5
    hour = pmod(to_epoch_hour(started_at), lit(24))
    return coalesce(hour + when(is_weekend, 24).otherwise(0), lit(N_SLOTS - 1))


@dataclass(frozen=True)
class TravelTimeModel:
    """``links`` has ``(src, dst, weight, travel_s)`` and ``slots`` has ``(slot, factor, overhead_s)``."""

    links: DataFrame
    slots: DataFrame

    def save(self, path: str, overwrite: bool = False) -> TravelTimeModel:
        """Write the model and return the stored copy."""
        return TravelTimeModel(
            materialize_table(self.links, f"{path}/links", overwrite),
            materialize_table(self.slots, f"{path}/slots", overwrite),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TravelTimeModel:
        """Load a model written by ``save``."""
        return cls(
            spark.read.parquet(f"{path}/links"), spark.read.parquet(f"{path}/slots")
        )

    def predict(self, trips: DataFrame) -> DataFrame:
        """Return the total leg time ``legs_s`` and predicted duration ``predicted_s`` of each complete trip."""
        planned_trips = trips.select(
            "trip_id", _get_time_slot(col("started_at")).alias("slot"), "stops"
        ).distinct()
        trip_totals = (
            priced_legs(planned_trips, self.links)
            .groupBy("trip_id", "slot")
            .agg(
                _deterministic_sum(col("travel_s")).alias("legs_s"),
                _is_complete_trip().alias("is_complete"),
            )
        )
        trips_with_factors = skew_join(
            trip_totals.filter("is_complete"), self.slots, "slot", table_rows=N_SLOTS
        )
        seconds = (col("overhead_s") + col("legs_s")) * col("factor")
        predicted = when(seconds.isNotNull(), greatest(seconds, lit(MIN_TRIP_SECONDS)))
        return trips_with_factors.select(
            "trip_id", "legs_s", predicted.alias("predicted_s")
        )


def _is_plausible_duration(expected: Column) -> Column:
    return col("duration_s").between(
        expected / OUTLIER_FACTOR, expected * OUTLIER_FACTOR
    )


def _fit_curve(trip_totals: DataFrame, terms: list[Column]) -> np.ndarray | None:
    """Fit non-negative overhead and curve coefficients, or return None if there are no trips.

    The initial estimate uses a median to be robust to outliers. Each pass then minimises the squared
    relative error over the trips that are not outliers under the previous estimate.
    """
    initial_coefficients = np.array([0.0, 1.0, 1.0, 0.0])
    # Rounding reduces the number of distinct ratios, which keeps the exact median's buffer small.
    log_ratio = F.round(
        log(col("duration_s") / _linear_combination(initial_coefficients, terms)), 1
    )
    median_log_ratio = trip_totals.agg(median(log_ratio)).first()[0]
    if median_log_ratio is None:
        return None
    coefficients = initial_coefficients * exp(median_log_ratio)
    for _ in range(CURVE_PASSES):
        expected = _linear_combination(coefficients, terms)
        scaled_terms = [
            (term / expected).try_cast("decimal(18,6)")
            for term in (*terms, col("duration_s"))
        ]
        gram_matrix = np.array(
            compute_gram_matrix(
                trip_totals.filter(_is_plausible_duration(expected)), scaled_terms
            ),
            dtype=float,
        )
        if gram_matrix.any():
            coefficients = _solve_non_negative(
                gram_matrix[:-1, :-1], gram_matrix[:-1, -1]
            )
    return coefficients


def _solve_non_negative(matrix: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Solve the normal equations, repeatedly dropping the most negative coefficient until none is negative."""
    coefficients = np.zeros(len(rhs))
    is_active = np.ones(len(rhs), dtype=bool)
    while True:
        coefficients[is_active] = np.linalg.lstsq(
            matrix[np.ix_(is_active, is_active)], rhs[is_active], rcond=1e-9
        )[0]
        min_index = coefficients.argmin()
        if coefficients[min_index] >= 0:
            return coefficients
        coefficients[min_index], is_active[min_index] = 0.0, False


def _fit_slot_effects(residuals: DataFrame) -> DataFrame:
    """Return ``(slot, effect, n_trips)`` for every time slot, where ``effect`` is the log of its factor."""
    effect = _deterministic_sum(col("residual")) / (
        count("residual") + SLOT_PRIOR_TRIPS
    )
    all_slots = residuals.sparkSession.range(N_SLOTS, numPartitions=1).toDF("slot")
    return (
        union_all([residuals, all_slots])
        .groupBy("slot")
        .agg(
            coalesce(effect, lit(0.0)).alias("effect"),
            count("residual").alias("n_trips"),
        )
    )


def _with_link_effects(links: DataFrame, leg_shares: DataFrame) -> DataFrame:
    """Add an ``effect`` column with the log of each link's factor.

    ``leg_shares`` has one row per leg with its trip's ``residual`` and its ``share`` of the trip's time.
    Most links have few or no observations, so their residuals are pooled with those at both endpoints.
    """
    aggregations = [
        _deterministic_sum(col("share") * col("residual")).alias("pull"),
        _deterministic_sum(col("share")).alias("trips"),
    ]
    link_stats = leg_shares.groupBy("src", "dst").agg(*aggregations)
    node_stats = (
        leg_shares.withColumn("node", explode(array("src", "dst")))
        .groupBy("node")
        .agg(*aggregations)
    )
    links_with_stats = join_endpoints(
        links.join(link_stats, EDGE_KEY, "left"), node_stats, "left"
    ).fillna(0.0)

    def pool_statistic(name: str) -> Column:
        return OWN_LINK_WEIGHT * col(name) + col(f"src_{name}") + col(f"dst_{name}")

    effect = pool_statistic("pull") / (pool_statistic("trips") + LINK_PRIOR_TRIPS)
    return links_with_stats.select(*links.columns, effect.alias("effect"))


def _get_training_legs(trips: DataFrame, links: DataFrame) -> DataFrame:
    """Return the ``priced_legs`` of the deduplicated trips with a positive duration."""
    slot = _get_time_slot(col("started_at")).alias("slot")
    timed_trips = trips.filter(col("duration_s") > 0).select(
        "trip_id", slot, "duration_s", "stops"
    )
    return priced_legs(timed_trips.distinct(), links)


def _aggregate_trip_totals(legs: DataFrame) -> DataFrame:
    """Sum each of ``_CURVE_TERMS`` per trip, keeping only complete trips."""
    sums = (
        _deterministic_sum(term).alias(name)
        for name, term in zip(_CURVE_TERMS, _build_leg_terms(), strict=True)
    )
    by_trip = legs.groupBy("trip_id", "slot", "duration_s")
    return by_trip.agg(*sums, _is_complete_trip().alias("is_complete")).filter(
        "is_complete"
    )


def fit_travel_times(
    trips: DataFrame, edges: DataFrame, fit_overhead: bool = True
) -> TravelTimeModel:
    """Fit a model to the complete ``trips`` with a positive ``duration_s``.

    The curve is fitted first, then the time slot effects on its residuals, and then the link effects.
    Every node pair in ``edges`` gets a travel time for a typical hour, null only if no trip qualifies.
    If ``fit_overhead`` is false, durations are modelled by link times alone, which is what a
    fastest-route search assumes.
    """
    links = checkpoint(cheapest_edges(edges))
    legs = checkpoint(_get_training_legs(trips, links))
    trip_totals = checkpoint(_aggregate_trip_totals(legs))

    terms = [lit(float(fit_overhead)), *map(col, _CURVE_TERMS)]
    coefficients = _fit_curve(trip_totals, terms)
    expected = leg_s = overhead_s = lit(None).cast("double")
    if coefficients is not None:
        expected = _linear_combination(coefficients, terms)
        leg_s = _linear_combination(coefficients[1:], _build_leg_terms())
        overhead_s = lit(float(coefficients[0]))

    residuals = trip_totals.filter(_is_plausible_duration(expected)).withColumns(
        {"expected": expected, "residual": log(col("duration_s") / expected)}
    )
    slots = checkpoint(_fit_slot_effects(residuals))
    median_slot_effect = (
        slots.agg(percentile("effect", 0.5, col("n_trips"))).first()[0] or 0.0
    )

    adjusted_residuals = skew_join(residuals, slots, "slot", table_rows=N_SLOTS).select(
        "trip_id", "expected", (col("residual") - col("effect")).alias("residual")
    )
    share = (leg_s / col("expected")).alias("share")
    leg_shares = checkpoint(
        legs.join(adjusted_residuals, "trip_id").select("src", "dst", "residual", share)
    )

    travel_s = leg_s * F.exp(col("effect") + median_slot_effect)
    factor = F.exp(col("effect") - median_slot_effect)
    return TravelTimeModel(
        _with_link_effects(links, leg_shares).select(
            "src", "dst", "weight", travel_s.alias("travel_s")
        ),
        slots.select(
            "slot",
            factor.alias("factor"),
            (overhead_s * exp(median_slot_effect)).alias("overhead_s"),
        ),
    )


def build_error_report(
    model: TravelTimeModel,
    training: DataFrame,
    held_out: DataFrame,
    prediction_col: str = "predicted_s",
) -> DataFrame:
    """Compare the model with a baseline that always predicts the median training duration.

    Returns one row with ``n_trips``, ``median_error_s`` and ``baseline_error_s``, over the complete
    ``held_out`` trips with a positive duration. ``prediction_col`` names an output column of ``predict``.
    """

    def score_trips(trips: DataFrame) -> DataFrame:
        timed_trips = trips.filter(col("duration_s") > 0)
        return model.predict(timed_trips).join(
            timed_trips.select("trip_id", "duration_s").distinct(), "trip_id"
        )

    def median_absolute_error(prediction: Column) -> Column:
        return percentile_approx(F.abs(prediction - col("duration_s")), 0.5)

    median_duration = (
        score_trips(training).agg(percentile_approx("duration_s", 0.5)).first()[0]
    )
    return score_trips(held_out).agg(
        count("*").alias("n_trips"),
        median_absolute_error(col(prediction_col)).alias("median_error_s"),
        median_absolute_error(lit(median_duration).cast("double")).alias(
            "baseline_error_s"
        ),
    )
