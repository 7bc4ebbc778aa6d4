"""Numbering rows by the range of sorted borders that they lie in."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def borders_below(value: Column, borders: Sequence) -> Column:
    """How many of the ascending ``borders`` are less than ``value``.

    Every so many borders form a group, so a row is compared with one border of
    each group and then with those of its own: about twice the root of their number.
    """
    if not borders:
        return F.lit(0)
    size = math.isqrt(len(borders)) + 1
    below = lambda border: border < value
    group = F.size(F.filter(F.lit(list(borders[size - 1::size])), below))
    return group * size + F.size(F.filter(F.slice(F.lit(list(borders)), group * size + 1, F.lit(size)), below))
