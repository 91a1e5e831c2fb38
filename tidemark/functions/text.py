"""Text values as people type them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Space, tab, line breaks, vertical tab, form feed and the no-break space.
WHITE_SPACE = " \t\n\r\x0b\x0c "


def trimmed(value: Column) -> Column:
    """The text without surrounding white space of any kind."""
    return F.trim(value, F.lit(WHITE_SPACE))
