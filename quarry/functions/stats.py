"""Statistics over columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def pearson(x: Column, y: Column) -> Column:
    """Pearson correlation of x and y as an aggregate; null when either is constant or
    there are no rows.

    Mathematically this is (nΣxy − ΣxΣy) / (√(nΣx² − (Σx)²) √(nΣy² − (Σy)²)); it is
    computed from population covariance and standard deviations, which Spark
    accumulates with numerically stable updates, and ``try_divide`` gives null instead
    of failing on a zero denominator.
    """
    return F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
