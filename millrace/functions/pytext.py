"""Render values the way Python's ``repr`` prints them, as Spark expressions.

Used to write text that is byte-for-byte what a Python job would have printed
for the same values, without leaving the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_REST_LEN = 1 << 20


def with_float_text(df: DataFrame, column: str, out: str) -> DataFrame:
    """Add ``out``: the DOUBLE ``column`` as Python prints a float.

    ``1.5``, ``120.0``, ``1e+16``, ``1.5e-05``, ``inf``; NULL prints ``None``.
    Spark's DOUBLE-to-STRING cast already gives round-trip digits in Java
    layout (``1.23456785E7``).  This keeps those digits and re-lays them out
    as Python does: positional for decimal exponents from -4 to 15, otherwise
    ``d.ddde+XX``.  Each step is its own projection, so every intermediate
    value is computed once per row.
    """
    tmp = [f"_{out}_{i}" for i in range(6)]
    s, a, mant, digits, e10, n = tmp
    step = df.withColumn(s, F.col(column).cast("string"))
    step = step.withColumn(
        a, F.when(F.col(s).startswith("-"), F.col(s).substr(F.lit(2), F.lit(_REST_LEN))).otherwise(F.col(s))
    )
    sci = F.col(a).contains("E")
    step = step.withColumn(mant, F.when(sci, F.substring_index(F.col(a), "E", 1)).otherwise(F.col(a)))
    int_part = F.substring_index(F.col(mant), ".", 1)
    frac = F.when(F.col(mant).contains("."), F.substring_index(F.col(mant), ".", -1)).otherwise(F.lit(""))
    frac_lead_zeros = F.length(frac) - F.length(F.ltrim(frac, F.lit("0")))
    # Digits without the point, and the decimal exponent of the first digit.
    step = step.select(
        "*",
        F.rtrim(
            F.when(sci | (int_part != "0"), F.concat(int_part, frac)).otherwise(F.ltrim(frac, F.lit("0"))),
            F.lit("0"),
        ).alias(digits),
        F.when(sci, F.substring_index(F.col(a), "E", -1).cast("int"))
        .when(int_part != "0", F.length(int_part) - 1)
        .otherwise(-(frac_lead_zeros + 1))
        .alias(e10),
    )
    step = step.withColumn(n, F.length(F.col(digits)))
    d, e, k = F.col(digits), F.col(e10), F.col(n)
    positional_big = F.when(
        k <= e + 1, F.concat(d, F.repeat(F.lit("0"), e + 1 - k), F.lit(".0"))
    ).otherwise(F.concat(d.substr(F.lit(1), e + 1), F.lit("."), d.substr(e + 2, F.lit(_REST_LEN))))
    positional_small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -e - 1), d)
    scientific = F.concat(
        d.substr(F.lit(1), F.lit(1)),
        F.when(k > 1, F.concat(F.lit("."), d.substr(F.lit(2), F.lit(_REST_LEN)))).otherwise(F.lit("")),
        F.lit("e"),
        F.when(e < 0, F.lit("-")).otherwise(F.lit("+")),
        F.when(F.abs(e) < 10, F.lit("0")).otherwise(F.lit("")),
        F.abs(e).cast("string"),
    )
    body = (
        F.when(F.col(a) == "Infinity", F.lit("inf"))
        .when(F.col(a) == "NaN", F.lit("nan"))
        .when(k == 0, F.lit("0.0"))
        .when((e >= 0) & (e < 16), positional_big)
        .when((e >= -4) & (e < 0), positional_small)
        .otherwise(scientific)
    )
    sign = F.when(F.col(s).startswith("-") & (F.col(a) != "NaN"), F.lit("-")).otherwise(F.lit(""))
    text = F.when(F.col(column).isNull(), F.lit("None")).otherwise(F.concat(sign, body))
    return step.withColumn(out, text).drop(*tmp)
