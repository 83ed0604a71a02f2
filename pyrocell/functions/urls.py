"""Lookup request URLs built from coordinates."""

from pyspark.sql import Column, functions as F


def _positional(sign: Column, digits: Column, exp: Column) -> Column:
    """``sign`` + the decimal ``d.ddd x 10^exp`` (``digits`` without trailing zeros) without exponent."""
    n = F.length(digits)
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    whole = F.concat(sign, digits, F.repeat(F.lit("0"), exp - n + 1), F.lit(".0"))
    point = F.concat(sign, F.substr(digits, F.lit(1), exp + 1), F.lit("."), F.substr(digits, exp + 2, n))
    return F.when(exp < 0, small).when(n - 1 <= exp, whole).otherwise(point)


def _from_scientific(text: Column) -> Column:
    pattern = r"^(-?)(\d)(?:\.(\d+))?[eE]\+?(-?\d+)$"
    digits = F.regexp_replace(F.concat(F.regexp_extract(text, pattern, 2), F.regexp_extract(text, pattern, 3)), "0+$", "")
    return _positional(F.regexp_extract(text, pattern, 1), digits, F.regexp_extract(text, pattern, 4).cast("int"))


# The least positive normal double, 2**-1022.
MIN_NORMAL_DOUBLE = 2.2250738585072014e-308


def shortest_decimal_text(c) -> Column:
    """A double as the shortest decimal text that reads back as the same value, never with an exponent.

    Spark renders doubles with the JVM's ``Double.toString``, which switches to ``d.dddE<n>`` below
    1e-3 and from 1e7 (rewritten here by moving the decimal point) and which, before Java 19, can
    emit more digits than needed, or a farther last digit, once it renders 16 or more, and for
    subnormal values.  For those, lengths are tried in turn (15 to 17; 1 to 17 for subnormals) and
    the first that reads back exactly is kept; 15 digits also cover every shorter form of a normal
    value, whose padding zeros are dropped.
    """
    c = F.col(c) if isinstance(c, str) else c
    java = c.cast("string")
    significant = F.length(F.regexp_replace(F.regexp_replace(F.regexp_replace(java, "E.*$", ""), "[-.]", ""),
                                            "^0+|0+$", ""))
    subnormal = (F.abs(c) < F.lit(MIN_NORMAL_DOUBLE)) & (c != 0)
    tries = [(subnormal, p) for p in range(1, 18)] + [(significant >= max(p, 16), p) for p in (15, 16, 17)]
    shorter = None
    for needed, p in tries:
        attempt = F.format_string(f"%.{p - 1}e", c)
        reads_back = needed & (attempt.try_cast("double") == c)
        shorter = F.when(reads_back, attempt) if shorter is None else shorter.when(reads_back, attempt)
    return (F.when(shorter.isNotNull(), _from_scientific(shorter))
            .when(java.contains("E"), _from_scientific(java))
            .otherwise(java))


def build_request_url(base: str, lat, lon) -> Column:
    """``base?lat=..&lon=..&units=metric``; the service key is added by the fetcher, never stored."""
    return F.concat(F.lit(base), F.lit("?lat="), shortest_decimal_text(lat),
                    F.lit("&lon="), shortest_decimal_text(lon), F.lit("&units=metric"))
