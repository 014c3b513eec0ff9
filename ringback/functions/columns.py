"""Helpers to avoid re-evaluating expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, inline, struct


def evaluate_once(*columns: Column) -> Column:
    """Wrap named columns in a generator so that each is evaluated only once.

    Spark inlines a regular column's expression into every filter that references it and evaluates
    each copy. A generator acts as an optimization barrier.
    """
    return inline(array(struct(*columns)))
