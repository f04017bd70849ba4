"""Text normalization for case- and accent-insensitive comparison."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark ships ICU for its collations but has no SQL function for Unicode decomposition.
_NORMALIZER = "com.ibm.icu.text.Normalizer"


def folded(text: Column | str) -> Column:
    """Normalize text to NFD, strip combining marks and convert to lowercase. Whitespace is preserved.

    Unlike a collation, this returns a plain string, so it supports hash joins and hash aggregation.
    ASCII text skips the decomposition. Spark only allows the expression in projections and
    filters: select it as a column before using it as a join key.
    """
    decomposed = F.reflect(F.lit(_NORMALIZER), F.lit("decompose"), text, F.lit(False))
    has_non_ascii = F.octet_length(text) != F.length(text)
    unaccented = F.regexp_replace(decomposed, r"\p{M}", "")
    return F.when(has_non_ascii, F.lower(unaccented)).otherwise(F.lower(text))
