"""Column helpers for registry text.

Every raw registry value arrives as text exactly as published: codes that may
have lost their leading zeros, dates as ``yyyyMMdd``, money with a decimal
comma, statistics with placeholder symbols.  These helpers turn such text into
typed columns.  They return ``Column`` expressions only, so they stay inside
Spark's generated code and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Replacement for every run of exactly eleven digits found in a name.
PERSONAL_ID_MASK = "***.***.***-**"
# A maximal run of exactly eleven ASCII digits: no digit right before or after.
ELEVEN_DIGIT_RUN = r"(?<![0-9])[0-9]{11}(?![0-9])"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean(c: ColumnOrName) -> Column:
    """Strip leading and trailing U+0020 spaces; empty text becomes NULL.

    Tabs, newlines and no-break spaces are kept on purpose: only the plain
    space is padding in the published files.  ``trim`` strips just that one, and
    faster than a trim that is told which characters to strip.
    """
    return F.nullif(F.trim(_col(c)), F.lit(""))


def pad(c: ColumnOrName, width: int) -> Column:
    """Clean, then left-pad with zeros to ``width``; longer values stay whole.

    ``lpad`` alone would truncate a value longer than the width, which would
    turn an invalid code into a valid-looking one.
    """
    v = clean(c)
    return F.when(F.length(v) >= width, v).otherwise(F.lpad(v, width, "0"))


def to_int(c: ColumnOrName) -> Column:
    """Clean text made only of ASCII digits as an integer, else NULL."""
    v = clean(c)
    return F.when(v.rlike(r"^[0-9]+$"), v.try_cast("int"))


def to_date(c: ColumnOrName) -> Column:
    """Clean text of exactly eight digits forming a real ``yyyyMMdd`` date.

    ``00000000``, impossible days such as ``20230230`` and any other length
    give NULL.
    """
    v = clean(c)
    return F.when(v.rlike(r"^[0-9]{8}$"), F.try_to_date(v, "yyyyMMdd"))


def to_money(c: ColumnOrName) -> Column:
    """Decimal-comma money text as DECIMAL(18,2), else NULL.

    Only ``-?digits`` with an optional comma and one or two decimals is
    accepted, so thousand separators (``1.234,56``) give NULL.
    """
    v = clean(c)
    return F.when(
        v.rlike(r"^-?[0-9]+(,[0-9]{1,2})?$"),
        F.regexp_replace(v, ",", ".").try_cast("decimal(18,2)"),
    )


def flag_sn(c: ColumnOrName) -> Column:
    """Strict S/N flag: ``S`` is true, ``N`` is false, anything else NULL."""
    v = clean(c)
    return F.when(v == "S", F.lit(True)).when(v == "N", F.lit(False))


def stat_value(c: ColumnOrName, type_name: str) -> Column:
    """A statistics cell: ``-`` is zero, blank and ``X``/``..``/``...`` NULL.

    Any other text is cast strictly, so a malformed number fails the job
    instead of silently becoming NULL.
    """
    v = F.btrim(_col(c), F.lit(" "))
    return (
        F.when(v == "-", F.lit(0).cast(type_name))
        .when(_col(c).isNull() | v.isin("", "X", "..", "..."), F.lit(None).cast(type_name))
        .otherwise(v.cast(type_name))
    )


def mask_personal_ids(c: ColumnOrName) -> Column:
    """Replace every maximal run of exactly eleven digits with the mask.

    Runs of ten or twelve digits and formatted ids (``123.456.789-01``) stay.
    """
    return F.regexp_replace(_col(c), ELEVEN_DIGIT_RUN, PERSONAL_ID_MASK)


def search_key(c: ColumnOrName) -> Column:
    """The text without outer spaces, under a collation that ignores case and accents of any letter."""
    return F.collate(F.btrim(_col(c), F.lit(" ")), "UNICODE_CI_AI")


def _digit(c: Column, pos: int) -> Column:
    return F.substring(c, pos, 1).cast("int")


def personal_id_valid(run: ColumnOrName) -> Column:
    """True when an eleven-digit run carries valid personal-id check digits.

    d10 = 0 if r < 2 else 11 - r with r = sum(d1..d9 weighted 10..2) mod 11;
    d11 likewise over d1..d10 weighted 11..2.
    """
    r = _col(run)
    s1 = sum(_digit(r, i) * (11 - i) for i in range(1, 10))
    s2 = sum(_digit(r, i) * (12 - i) for i in range(1, 11))
    r1, r2 = s1 % 11, s2 % 11
    d10 = F.when(r1 < 2, 0).otherwise(11 - r1)
    d11 = F.when(r2 < 2, 0).otherwise(11 - r2)
    return (_digit(r, 10) == d10) & (_digit(r, 11) == d11)


# Check-digit weights of the 14-character establishment id.
COMPANY_ID_WEIGHTS_13 = [5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2]
COMPANY_ID_WEIGHTS_14 = [6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2]


def company_id_format_ok(c: ColumnOrName) -> Column:
    """Exactly 14 characters of ASCII digits or capital letters.

    ``\\z`` anchors at the true end, so a trailing newline fails.
    """
    return F.coalesce(_col(c).rlike(r"^[0-9A-Z]{14}\z"), F.lit(False))


def company_id_digits_ok(c: ColumnOrName) -> Column:
    """Check digits of a well-formed id; value of a character = code point - 48.

    The sums are unrolled so they compile into generated code.  Evaluate it
    in a projection or an aggregate over a materialized id column: a filter
    on it would be pushed below the projection that builds the id and repeat
    the id expression once per position.
    """
    v = _col(c)

    def val(pos: int) -> Column:
        return F.ascii(F.substring(v, pos, 1)) - 48

    s1 = sum(val(i + 1) * w for i, w in enumerate(COMPANY_ID_WEIGHTS_13))
    s2 = sum(val(i + 1) * w for i, w in enumerate(COMPANY_ID_WEIGHTS_14))
    r1, r2 = s1 % 11, s2 % 11
    d13 = F.when(r1 < 2, 0).otherwise(11 - r1)
    d14 = F.when(r2 < 2, 0).otherwise(11 - r2)
    return (val(13) == d13) & (val(14) == d14)


def company_id_valid(c: ColumnOrName) -> Column:
    """Format and check digits both hold; NULL ids are invalid."""
    return company_id_format_ok(c) & F.coalesce(company_id_digits_ok(c), F.lit(False))
