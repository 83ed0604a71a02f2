"""Text tidying for categorical labels."""

from pyspark.sql import Column, functions as F


def normalize_label(c) -> Column:
    """Lower-case, strip U+0020 at both ends, then upper-case each letter after a space.

    ``trim`` removes spaces only and ``initcap`` starts words at spaces only, so a tab-led
    label keeps its tab and ``a/b`` becomes ``A/b``.  Null stays null.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.initcap(F.trim(F.lower(c)))
