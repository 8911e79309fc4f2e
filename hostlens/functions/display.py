"""Display formats used by the dashboards."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Byte-rate units, 1000-based: (threshold, divisor, suffix), largest first.
RATE_UNITS = [(1e9, 1e9, "GB"), (1e6, 1e6, "MB"), (1e3, 1e3, "KB")]
# The same units 1024-based, as the web dashboard prints them.
BINARY_UNITS = [(1024.0 ** 3, 1024.0 ** 3, "GB"), (1024.0 ** 2, 1024.0 ** 2, "MB"), (1024.0, 1024.0, "KB")]


def _decimal_text(v: Column, places: int) -> Column:
    """v rounded half up on its decimal value, printed with exactly ``places`` decimals."""
    return F.round(v, places).cast(f"decimal(38,{places})").cast("string")


def format_rate(v: Column, binary: bool = False) -> Column:
    """'950 B', '2.39 KB', '1.20 MB', '3.00 GB'; null stays null. ``binary`` uses 1024."""
    out = F.concat(_decimal_text(v, 0), F.lit(" B"))
    for threshold, divisor, suffix in reversed(BINARY_UNITS if binary else RATE_UNITS):
        out = F.when(v >= threshold, F.concat(_decimal_text(v / divisor, 2), F.lit(f" {suffix}"))).otherwise(out)
    return F.when(v.isNull(), F.lit(None).cast("string")).otherwise(out)


def capacity_level(cpu: Column) -> Column:
    """'critical' above 95, 'warning' above 80, else 'ok'; null cpu gives null."""
    return (F.when(cpu > 95, F.lit("critical")).when(cpu > 80, F.lit("warning"))
            .when(cpu.isNotNull(), F.lit("ok")))
