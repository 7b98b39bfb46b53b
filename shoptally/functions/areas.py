"""Normalize client-supplied addresses into area names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"


def clean_area(address: Column | str = "address_name") -> Column:
    """Remove all no-break spaces from the address, preserving case, regular spaces and accents."""
    return F.replace(address, F.lit(NO_BREAK_SPACE), F.lit(""))


def legacy_area(address: Column | str = "address_name") -> Column:
    """Return the area name used in legacy tables, removing only the sequence of a no-break space and ``+``."""
    return F.replace(address, F.lit(NO_BREAK_SPACE + "+"), F.lit(""))
