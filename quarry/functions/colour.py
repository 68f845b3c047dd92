"""sRGB (IEC 61966-2-1) to CIE 1976 L*a*b* with the D65 white point.

The same conversion is offered as DataFrame columns and as a SQL statement, so that a
model pipeline can derive the features itself through a ``SQLTransformer`` stage.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Linear sRGB to XYZ matrix rows, and the D65 reference white (X, Y, Z).
RGB_TO_XYZ = [
    (0.4124564, 0.3575761, 0.1804375),
    (0.2126729, 0.7151522, 0.0721750),
    (0.0193339, 0.1191920, 0.9503041),
]
D65_WHITE = (0.95047, 1.0, 1.08883)

_DELTA = 6.0 / 29.0


def _linear(channel: Column) -> Column:
    c = channel / F.lit(255.0)
    return F.when(c <= 0.04045, c / 12.92).otherwise(F.pow((c + 0.055) / 1.055, 2.4))


def _f(t: Column) -> Column:
    return F.when(t > _DELTA ** 3, F.cbrt(t)).otherwise(t / (3 * _DELTA ** 2) + 4.0 / 29.0)


def rgb_to_lab(r: Column, g: Column, b: Column) -> tuple[Column, Column, Column]:
    """(L*, a*, b*) columns of channels 0-255; null when a channel is null."""
    lin = [_linear(r), _linear(g), _linear(b)]
    xyz = [(row[0] * lin[0] + row[1] * lin[1] + row[2] * lin[2]) / white
           for row, white in zip(RGB_TO_XYZ, D65_WHITE)]
    fx, fy, fz = (_f(v) for v in xyz)
    return 116 * fy - 16, 500 * (fx - fy), 200 * (fy - fz)


def _sql_num(x: float) -> str:
    return f"{x!r}D"


def _sql_linear(c: str) -> str:
    v = f"(CAST({c} AS DOUBLE) / 255.0D)"
    return (f"(CASE WHEN {v} <= 0.04045D THEN {v} / 12.92D "
            f"ELSE pow(({v} + 0.055D) / 1.055D, 2.4D) END)")


def _sql_f(t: str) -> str:
    return (f"(CASE WHEN {t} > {_sql_num(_DELTA ** 3)} THEN cbrt({t}) "
            f"ELSE {t} / {_sql_num(3 * _DELTA ** 2)} + {_sql_num(4.0 / 29.0)} END)")


def lab_select_sql(table: str = "__THIS__", r: str = "R", g: str = "G", b: str = "B") -> str:
    """``SELECT *, labL, labA, labB FROM table`` as Spark SQL (the ``SQLTransformer``
    placeholder ``__THIS__`` by default). All arithmetic is in doubles, as in
    :func:`rgb_to_lab`."""
    lin = [_sql_linear(r), _sql_linear(g), _sql_linear(b)]
    xyz = [f"(({_sql_num(row[0])} * {lin[0]} + {_sql_num(row[1])} * {lin[1]} + {_sql_num(row[2])} * {lin[2]})"
           f" / {_sql_num(white)})"
           for row, white in zip(RGB_TO_XYZ, D65_WHITE)]
    fx, fy, fz = (_sql_f(v) for v in xyz)
    return (f"SELECT *, 116.0D * {fy} - 16.0D AS labL, 500.0D * ({fx} - {fy}) AS labA, "
            f"200.0D * ({fy} - {fz}) AS labB FROM {table}")
