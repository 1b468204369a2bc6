"""Statistical expressions that Spark does not have built in."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def median_of_sorted(values: Column) -> Column:
    """Return the median of a non-empty sorted array, averaging the two middle values if its length is even."""
    last_idx = F.size(values) - 1
    return (
        F.get(values, F.floor(last_idx / 2).cast("int"))
        + F.get(values, F.ceil(last_idx / 2).cast("int"))
    ) / 2


def student_t_tail(t: Column, dof: Column) -> Column:
    """Return P(T > t) for Student's t-distribution with ``dof`` degrees of freedom, an integer of at least 2.

    For integer degrees of freedom, the CDF is a finite series in the cosine of atan(t / sqrt(dof)).
    See Abramowitz and Stegun, Handbook of Mathematical Functions, 26.7.3-4.
    """
    angle = F.atan(t / F.sqrt(dof))
    cosine = F.cos(angle)
    is_odd = dof % 2 == 1

    def add_term(acc: Column, power: Column) -> Column:
        next_term = acc.term * cosine * cosine * (power + 1) / (power + 2)
        return F.struct((acc.total + acc.term).alias("total"), next_term.alias("term"))

    initial_acc = F.struct(
        F.lit(0.0).alias("total"), F.when(is_odd, cosine).otherwise(1.0).alias("term")
    )
    series = F.aggregate(
        F.sequence(dof % 2, dof - 2, F.lit(2)), initial_acc, add_term
    ).total * F.sin(angle)
    central_mass = F.when(is_odd, (angle + series) * (2 / math.pi)).otherwise(series)
    return (1 - central_mass) / 2
