"""Column expressions that type and normalise raw survey text.

Every function maps Column -> Column and stays inside Spark's generated
code: no Python runs per row.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace class used when collapsing runs: space, tab, LF, form feed, CR.
WHITESPACE_RUN = "[ \t\n\f\r]+"

# The Unicode space separators (general category Zs): space, no-break space,
# ogham space mark, en quad through hair space (U+2000-U+200A), narrow
# no-break space, medium mathematical space, ideographic space.
SPACE_SEPARATORS = "".join(
    chr(c) for c in [0x0020, 0x00A0, 0x1680, *range(0x2000, 0x200B), 0x202F, 0x205F, 0x3000]
)

# A whole text: day, month and year between space separators, or else anything.
DAY_FIRST_OR_ANY = rf"(?s)^(?:[{SPACE_SEPARATORS}]*([0-9]{{1,2}})/([0-9]{{1,2}})/([0-9]{{4}})[{SPACE_SEPARATORS}]*|.*)\z"

# Written in place of a NULL part when building a surrogate key, so that
# NULL and the empty string give different keys.
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"

# Category labels of the product dimension: natural gas versus liquid fuels.
GAS_PRODUCT = "GNV"
GAS_CATEGORY = "Gás veicular"
LIQUID_CATEGORY = "Combustíveis líquidos"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing Unicode space separators (NBSP included,
    tabs not), the trim the survey data needs. A character-set trim, not a
    regular expression, so it stays cheap in generated code. Pure ASCII text
    can only have plain spaces, whose trim is several times faster."""
    text = _col(c)
    ascii_only = F.length(text) == F.octet_length(text)
    return F.when(ascii_only, F.trim(text)).otherwise(F.trim(text, F.lit(SPACE_SEPARATORS)))


def trim_text(c: Column | str) -> Column:
    """Trimmed text, case kept."""
    return strip(c)


def normalize_code(c: Column | str) -> Column:
    """Trimmed and upper-cased; inner spaces are kept (products, brands)."""
    return F.upper(strip(c))


def normalize_place(c: Column | str) -> Column:
    """Collapse whitespace runs to one space, trim, upper-case; accents stay."""
    return F.upper(strip(F.regexp_replace(_col(c), WHITESPACE_RUN, " ")))


def digits_only(c: Column | str) -> Column:
    """NULL becomes '' and every non-digit is removed (tax ids)."""
    return F.regexp_replace(F.coalesce(_col(c), F.lit("")), "[^0-9]", "")


def parse_day_first_date(c: Column | str, strict: bool = True) -> Column:
    """Day/month/year text to DATE. NULL stays NULL.

    Strict mode fails the job on any other text, whatever the session's ANSI
    setting; lenient mode gives NULL instead.
    """
    raw = _col(c)
    # One cheap step, as a filter on the date repeats it: other texts turn into "--", which is no date.
    parsed = F.regexp_replace(raw, DAY_FIRST_OR_ANY, "$3-$2-$1").try_cast("date")
    if not strict:
        return parsed
    message = F.concat(F.lit("unparseable observation date: '"), F.trim(raw, F.lit(SPACE_SEPARATORS)), F.lit("'"))
    return F.coalesce(parsed, F.when(raw.isNotNull(), F.raise_error(message)).cast("date"))


def parse_comma_decimal(c: Column | str) -> Column:
    """Comma-decimal text to DECIMAL(10,3): trimmed, comma becomes point, and
    anything that is not a plain number is NULL, exponents included."""
    return F.translate(strip(c), ",eE", ".??").try_cast("decimal(10,3)")


def normalize_unit(c: Column | str) -> Column:
    """Upper-case, collapse whitespace and put exactly one space each side of '/'."""
    text = F.regexp_replace(F.upper(strip(c)), WHITESPACE_RUN, " ")
    for near, spaced in ((" /", "/"), ("/ ", "/"), ("/", " / ")):
        text = F.replace(text, F.lit(near), F.lit(spaced))
    return text


def surrogate_key(*cols: Column | str) -> Column:
    """Lower-case hex MD5 of the parts as text joined by '-', NULL parts
    written as a fixed marker."""
    parts = [F.coalesce(_col(c).cast("string"), F.lit(NULL_KEY_PART)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def categorize_product(c: Column | str) -> Column:
    """Natural gas versus liquid fuels; NULL products count as liquid."""
    return F.when(_col(c) == F.lit(GAS_PRODUCT), F.lit(GAS_CATEGORY)).otherwise(F.lit(LIQUID_CATEGORY))


def week_start(c: Column | str) -> Column:
    """Monday on or before the date."""
    return F.trunc(_col(c), "week")


def month_start(c: Column | str) -> Column:
    """First day of the date's month."""
    return F.trunc(_col(c), "month")


def timestamp_ntz_literal(value) -> Column:
    """A wall-clock timestamp literal without time zone. Built from text so
    neither the Python process's nor the session's zone can shift it."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def round_half_away(x: Column, digits: int) -> Column:
    """Round a double half away from zero at `digits` decimals.

    Scales first and rounds to an integer, which matches rounding the binary
    double the way C's round() does.
    """
    scale = float(10 ** digits)
    return F.round(x.cast("double") * F.lit(scale), 0) / F.lit(scale)


def ratio(num: Column, den: Column, digits: int | None = 4) -> Column:
    """num / den in double, optionally rounded; NULL unless den > 0."""
    value = num.cast("double") / den.cast("double")
    if digits is not None:
        value = round_half_away(value, digits)
    return F.when(den.isNotNull() & (den > 0), value)


def relative_change(cur: Column, prev: Column, digits: int = 4) -> Column:
    """(cur - prev) / prev at 4 decimals; NULL unless prev is non-NULL and > 0.
    The difference is taken exactly in decimal before going to double."""
    return ratio(cur - prev, prev, digits)


def truncated_quantiles(price: Column, probs: tuple[float, ...] = (0.25, 0.5, 0.75), times: Column | int = 1) -> Column:
    """Exact, linearly interpolated quantiles of a DECIMAL(10,3) price,
    truncated toward zero to 3 decimals.

    Works on the integer number of thousandths so interpolation is exact in
    double (fractions are multiples of 1/4), then truncates with a bigint cast.
    Each price counts `times` times.
    Returns an array aligned with `probs`; use `quantile_at` to read it.
    """
    thousandths = (price * F.lit(1000)).cast("bigint")
    return F.percentile(thousandths, list(probs), times)


def quantile_at(quantiles: Column, i: int) -> Column:
    """Element i of `truncated_quantiles` as DECIMAL(10,3)."""
    return _from_thousandths(F.get(quantiles, i))


def truncated_median(price: Column, times: Column | int = 1) -> Column:
    """Exact median truncated to 3 decimals, as DECIMAL(10,3). Each price counts
    `times` times."""
    thousandths = (price * F.lit(1000)).cast("bigint")
    return _from_thousandths(F.percentile(thousandths, 0.5, times))


def _from_thousandths(x: Column) -> Column:
    """Double number of thousandths -> DECIMAL(10,3), truncating toward zero."""
    return (x.cast("bigint").cast("decimal(13,0)") * F.lit(Decimal("0.001"))).cast("decimal(10,3)")
