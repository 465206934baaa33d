"""Fit trip duration to route cost and leg count using exact least squares."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from itertools import combinations_with_replacement
from math import sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from routegraph.operators.walks import complete_trips

Matrix = list[list[Fraction]]


def compute_gram_matrix(df: DataFrame, columns: Sequence[Column]) -> Matrix:
    """Compute the sums of pairwise products of the decimal ``columns`` in one pass over ``df``.

    Decimal sums are exact, so the result does not depend on partitioning.
    """
    indexes = range(len(columns))
    index_pairs = list(combinations_with_replacement(indexes, 2))
    sums = df.agg(*(F.sum(columns[i] * columns[j]) for i, j in index_pairs)).first()
    upper_triangle = {
        pair: Fraction(total or 0)
        for pair, total in zip(index_pairs, sums, strict=True)
    }
    return [[upper_triangle[min(i, j), max(i, j)] for j in indexes] for i in indexes]


def _solve_normal_equations(augmented_matrix: Matrix) -> list[Fraction] | None:
    """Solve the normal equations by Gauss-Jordan elimination, or return None if there is no unique solution.

    The coefficient matrix is positive semi-definite, so a zero pivot occurs if and only if it is singular.
    """
    rows = augmented_matrix
    for i in range(len(rows)):
        if rows[i][i] == 0:
            return None
        pivot_row = [value / rows[i][i] for value in rows[i]]
        rows = [
            [
                value - row[i] * pivot_row_value
                for value, pivot_row_value in zip(row, pivot_row)
            ]
            for row in rows
        ]
        rows[i] = pivot_row
    return [row[-1] for row in rows]


def calibrate_weights(trips: DataFrame, edges: DataFrame) -> DataFrame:
    """Fit ``duration_s = base_s + per_weight_s * cost + per_leg_s * legs`` to complete trips with a positive duration.

    Returns one row with ``n_trips``, the three coefficients and ``rmse_s``; the last four are null if
    the fit is not unique. Rational arithmetic keeps the singularity check exact even for very large costs.
    """
    timed_trips = trips.filter(col("duration_s") > 0).select(
        "trip_id", "stops", "duration_s"
    )
    terms = [lit(1), col("cost"), col("n_legs"), col("duration_s")]
    *equations, duration_products = compute_gram_matrix(
        complete_trips(timed_trips, edges),
        [term.cast("decimal(18,0)") for term in terms],
    )
    n_trips = int(equations[0][0])
    coefficients = _solve_normal_equations(equations)
    fit_values = [None] * 4
    if coefficients is not None:
        explained_sum_of_squares = sum(
            coefficient * total
            for coefficient, total in zip(coefficients, duration_products)
        )
        fit_values = [
            *map(float, coefficients),
            sqrt((duration_products[-1] - explained_sum_of_squares) / n_trips),
        ]
    column_names = ("base_s", "per_weight_s", "per_leg_s", "rmse_s")
    return trips.sparkSession.range(1, numPartitions=1).select(
        lit(n_trips).cast("long").alias("n_trips"),
        *(
            lit(value).cast("double").alias(name)
            for name, value in zip(column_names, fit_values, strict=True)
        ),
    )
