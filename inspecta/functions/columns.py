"""Column expressions: parsing, labels, flags, bands and lookups.

Every function returns a `Column` built from built-in Spark SQL functions, so it
runs inside whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from inspecta.functions import constants as K


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flag(condition: Column) -> Column:
    """1 when the condition is true, 0 when it is false or null."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0)).cast("int")


def strip_edges(c: str | Column) -> Column:
    """Removes white space (tabs and no-break spaces too) from both ends."""
    return F.btrim(col(c), F.lit(K.EDGE_SPACE))


def normalize_text(c: str | Column, null_tokens: Sequence[str] = K.TEXT_NULL_TOKENS) -> Column:
    """Strips and upper-cases a text field; the given tokens become null."""
    v = F.upper(strip_edges(c))
    return F.when(~v.isin(*null_tokens), v)


def parse_timestamp(c: str | Column, formats: Sequence[str] = K.DATE_FORMATS) -> Column:
    """First format that parses the text, as a zone-less timestamp; else null."""
    parsed = [F.try_to_timestamp(col(c), F.lit(fmt)) for fmt in formats]
    return F.coalesce(*parsed).cast("timestamp_ntz")


def parse_decimal(c: str | Column) -> Column:
    """Decimal number from text with edge white space; other text gives null.

    Only decimal digits with a sign, a point and an exponent count, not the
    type suffixes and hexadecimal forms that a cast accepts.
    """
    # Most texts are short plain numbers, which need neither stripping nor a test for overflow.
    plain = col(c).rlike(r"^-?[0-9]{1,15}([.][0-9]{1,15})?$")
    return F.when(plain, col(c).try_cast("double")).otherwise(_parse_any_decimal(c))


def _parse_any_decimal(c: str | Column) -> Column:
    text = strip_edges(c)
    d = F.when(text.rlike(r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"), text.try_cast("double"))
    return F.when(F.abs(d) != F.lit(math.inf), d)


def whole_text(c: str | Column) -> Column:
    """Text of an optional sign and digits as a long, with any number of leading zeros; else null.

    Numbers beyond a long give null too.
    """
    text = strip_edges(c)
    digits = F.regexp_replace(text, "^([+-]?)0+(?=[0-9])", "$1")
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), digits.try_cast("long"))


def parse_whole_number(c: str | Column) -> Column:
    """Whole number read through a decimal, so '12.0' gives 12; '12.5' gives null."""
    d = _parse_any_decimal(c)
    # Up to 15 digits are exact in a decimal, too.
    return F.when(col(c).rlike("^[0-9]{1,15}$"), col(c).try_cast("long")).otherwise(F.when(d == F.floor(d), d.cast("long")))


def clean_zipcode(c: str | Column, null_tokens: Sequence[str] = K.ZIPCODE_NULL_TOKENS) -> Column:
    """First five characters of the zip code; the given tokens become null."""
    z = F.substring(col(c), 1, 5)
    return F.when(~z.isin(*null_tokens), z)


def is_valid_camis(c: str | Column, lo: int = K.CAMIS_MIN, hi: int = K.CAMIS_MAX) -> Column:
    """True when the text, edge white space removed, is a signed integer in range."""
    return F.coalesce(whole_text(c).between(lo, hi), F.lit(False))


def failure_label(
    score: str | Column = "score",
    critical_flag: str | Column = "critical_flag",
    grade: str | Column = "grade",
    threshold: float = K.FAIL_SCORE,
    fail_grades: Sequence[str] = K.FAIL_GRADES,
) -> Column:
    """1 when the score reaches the threshold, the flag is CRITICAL or the grade fails."""
    failed = (
        F.coalesce(col(score) >= threshold, F.lit(False))
        | F.coalesce(F.upper(col(critical_flag)) == "CRITICAL", F.lit(False))
        | F.coalesce(col(grade).isin(*fail_grades), F.lit(False))
    )
    return flag(failed)


def score_only_label(score: str | Column = "score", threshold: float = K.FAIL_SCORE) -> Column:
    """The exploratory label: 1 when the score reaches the threshold, null gives 0."""
    return flag(col(score) >= threshold)


def critical_flag(c: str | Column = "critical_flag") -> Column:
    return flag(F.upper(col(c)) == "CRITICAL")


def lookup(key: Column, mapping: Mapping, default=None) -> Column:
    """Value of a constant map at the key; the default when absent or null."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    value = F.try_element_at(F.create_map(*pairs), key)
    return value if default is None else F.coalesce(value, F.lit(default))


def monthly_risk(month: Column, risks: Sequence[float] = K.MONTHLY_RISK) -> Column:
    return lookup(month, {i + 1: r for i, r in enumerate(risks)})


def year_normalized(year: Column, start: int = K.YEAR_NORM_FROM, end: int = K.YEAR_NORM_TO) -> Column:
    x = (year.cast("double") - start) / float(end - start)
    return F.when(year.isNotNull(), F.least(F.greatest(x, F.lit(0.0)), F.lit(1.0)))


def cuisine_category(c: str | Column, groups=K.CUISINE_GROUPS) -> Column:
    """First group with a keyword contained in the cuisine (ignoring case), else OTHER."""
    u = F.upper(col(c))
    expr = None
    for name, keywords in groups:
        cond = None
        for kw in keywords:
            hit = u.contains(kw)
            cond = hit if cond is None else (cond | hit)
        cond = F.coalesce(cond, F.lit(False))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit("OTHER"))


def one_hot(c: str | Column, values: Sequence[str], prefix: str) -> list[Column]:
    """One boolean column `{prefix}_{value}` per value; null matches none of them."""
    return [F.coalesce(col(c) == F.lit(v), F.lit(False)).alias(f"{prefix}_{v}") for v in values]


def contains_any(c: str | Column, words: Iterable[str]) -> Column:
    """1 when the text contains any of the words ignoring case; null gives 0."""
    u = F.upper(col(c))
    cond = None
    for w in words:
        hit = u.contains(w.upper())
        cond = hit if cond is None else (cond | hit)
    return flag(cond)


def grade_from_score(score: str | Column = "score", a_max: float = K.GRADE_A_MAX, b_max: float = K.GRADE_B_MAX) -> Column:
    s = col(score)
    return F.when(s <= a_max, "A").when(s <= b_max, "B").when(s > b_max, "C")


def risk_level(p: str | Column, bands=K.RISK_BANDS) -> Column:
    """HIGH / MEDIUM / LOW band of a probability; null counts as the lowest band."""
    return _band(col(p), [(name, lo) for name, lo, _, _ in bands])


def risk_struct(p: str | Column, bands=K.RISK_BANDS) -> Column:
    """Band of a probability with its display colour and description."""
    level = risk_level(p, bands)
    colour = lookup(level, {name: c for name, _, c, _ in bands})
    text = lookup(level, {name: d for name, _, _, d in bands})
    return F.struct(level.alias("risk_level"), colour.alias("color"), text.alias("description"))


def map_colour(p: str | Column, colours=K.MAP_COLOURS) -> Column:
    return _band(col(p), list(colours))


def _band(p: Column, bands) -> Column:
    expr = None
    fallback = None
    for name, lo in bands:
        if lo is None:
            fallback = name
            continue
        cond = p >= lo
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr.otherwise(F.lit(fallback))


def safe_divide(num: Column, den: Column, default: float = 0.0) -> Column:
    """Quotient, or the default when the denominator is 0; null stays null."""
    return F.when(den == 0, F.lit(default)).otherwise(num / den)


def sanitize(c: str | Column) -> Column:
    """Null, NaN and infinities become 0, as a double."""
    x = col(c).cast("double")
    return F.when(x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(math.inf)), F.lit(0.0)).otherwise(x)
