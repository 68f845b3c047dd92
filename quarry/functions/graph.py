"""Adjacency lines of a directed link graph: ``node: target target ...``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A usable line starts with a decimal integer immediately followed by ':'.
ADJACENCY = r"(?s)^([0-9]+):(.*)\z"


def line_node(line: Column) -> Column:
    """The node of a usable line as a 64-bit integer; null for unusable lines."""
    return F.when(line.rlike(ADJACENCY), F.regexp_extract(line, ADJACENCY, 1).try_cast("bigint"))


def line_targets(line: Column) -> Column:
    """The targets of a line: white-space separated decimal integers after the colon."""
    rest = F.regexp_extract(line, ADJACENCY, 2)
    tokens = F.split(F.trim(rest, F.lit(" \t")), r"\s+")
    ids = F.transform(F.filter(tokens, lambda t: t.rlike(r"^[0-9]+\z")), lambda t: t.try_cast("bigint"))
    return F.filter(ids, lambda t: t.isNotNull())
