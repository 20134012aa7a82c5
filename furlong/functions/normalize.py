"""Column expressions that read the many spellings of racing values.

Every function takes and returns a :class:`pyspark.sql.Column` built from
native Spark expressions, so it runs inside whole-stage code generation and
never leaves the JVM.  A value that cannot be read becomes NULL; callers
keep the raw text beside it when they need to show what was rejected.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional decimal part.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# An integer: optional sign and digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# Fractional odds: a/b or a-b, each side digits with optional decimals.
FRACTION_PATTERN = r"^([0-9]+(\.[0-9]+)?)[/-]([0-9]+(\.[0-9]+)?)$"
# Unsigned plain odds.
PLAIN_ODDS_PATTERN = r"^[0-9]+(\.[0-9]+)?$"
# Distance: whole number, optional " n/d", then the unit m or f; rest ignored.
DISTANCE_PATTERN = r"^([0-9]+)(\s+([0-9]+)/([0-9]+))?\s*([mf])"
# ISO date, optionally followed by a +hh:mm offset or a T and a time.
ISO_DATE_PATTERN = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})(\+[0-9]{2}:[0-9]{2}|T.*)?$"
COMPACT_DATE_PATTERN = r"^[0-9]{8}$"
# Card file names: SIMD<yyyyMMdd><TRACK>_USA.xml
CARD_FILE_PATTERN = r"^SIMD([0-9]{8})([A-Za-z]{2,3})_USA\.xml$"
RACE_ID_PATTERN = r"^([A-Z]{2,3})-([0-9]{4}-[0-9]{2}-[0-9]{2})-R([0-9]+)$"
# Yards in one furlong.
YARDS_PER_FURLONG = 220.0
# Furlongs in one mile.
FURLONGS_PER_MILE = 8.0
# Curly and modifier apostrophes folded to a straight one in name keys.
CURLY_APOSTROPHES = "‘’ʼ"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c) -> Column:
    """Trimmed text, with empty text as NULL."""
    t = F.trim(_col(c))
    return F.when(t != "", t)


def to_number(c) -> Column:
    """Text to double when it is an optional sign, digits and decimals; else NULL.

    Blanks, ``nan``, infinities and junk all give NULL.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def to_integer(c) -> Column:
    """Text to int when it is an optional sign and digits only; else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


def odds_ratio(c) -> Column:
    """Odds text as a ratio: ``a/b`` and ``a-b`` give a/b, a plain number passes.

    Zero, a zero denominator, blanks and junk give NULL.
    """
    t = F.trim(_col(c))
    num = F.regexp_extract(t, FRACTION_PATTERN, 1).try_cast("double")
    den = F.regexp_extract(t, FRACTION_PATTERN, 3).try_cast("double")
    frac = F.try_divide(num, F.when(den != 0, den))
    plain = F.when(t.rlike(PLAIN_ODDS_PATTERN), t.try_cast("double"))
    value = F.when(t.rlike(FRACTION_PATTERN), frac).otherwise(plain)
    return F.when(value > 0, value)


def odds_decimal(c) -> Column:
    """Odds text as decimal odds: ``a/b`` gives a/b + 1, a plain number passes."""
    t = F.trim(_col(c))
    ratio = odds_ratio(t)
    return F.when(t.rlike(FRACTION_PATTERN), ratio + 1).otherwise(ratio)


def distance_furlongs(c) -> Column:
    """Distance text (``6F``, ``5 1/2f``, ``1 1/16M``, ``1m 70y``) in furlongs.

    A bare number, a yard-only text, blanks and junk give NULL.
    """
    t = F.lower(F.trim(_col(c)))
    ok = t.rlike(DISTANCE_PATTERN)
    whole = F.regexp_extract(t, DISTANCE_PATTERN, 1).try_cast("double")
    n = F.regexp_extract(t, DISTANCE_PATTERN, 3)
    d = F.regexp_extract(t, DISTANCE_PATTERN, 4)
    part = F.when(n != "", F.try_divide(n.try_cast("double"), F.when(d.try_cast("double") != 0, d.try_cast("double"))))
    has_part_ok = (n == "") | part.isNotNull()
    amount = whole + F.coalesce(part, F.lit(0.0))
    unit = F.regexp_extract(t, DISTANCE_PATTERN, 5)
    return F.when(ok & has_part_ok, F.when(unit == "m", amount * FURLONGS_PER_MILE).otherwise(amount))


def yards_to_furlongs(c) -> Column:
    """Signed yards text (negative means about) as absolute furlongs."""
    return F.abs(to_number(c)) / YARDS_PER_FURLONG


def parse_date(c) -> Column:
    """``yyyy-MM-dd`` with an optional ``+hh:mm`` or ``T...`` suffix, or ``yyyyMMdd``."""
    t = F.trim(_col(c))
    iso = F.regexp_extract(t, ISO_DATE_PATTERN, 1)
    return (
        F.when(t.rlike(ISO_DATE_PATTERN), F.try_to_date(iso, "yyyy-MM-dd"))
        .when(t.rlike(COMPACT_DATE_PATTERN), F.try_to_date(t, "yyyyMMdd"))
    )


def date_prefix(c) -> Column:
    """The first ten characters of a text read as ``yyyy-MM-dd``, else NULL."""
    p = F.substring(_col(c), 1, 10)
    return F.when(p.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(p, "yyyy-MM-dd"))


def race_id(track, race_date, race_number) -> Column:
    """``TRACK-yyyy-MM-dd-Rnn``; NULL unless the track has two or three letters."""
    tr = F.upper(F.trim(_col(track)))
    rn = _col(race_number)
    return F.when(
        tr.rlike(r"^[A-Z]{2,3}$") & _col(race_date).isNotNull() & rn.isNotNull() & (rn >= 0),
        F.format_string("%s-%s-R%02d", tr, F.date_format(_col(race_date), "yyyy-MM-dd"), rn),
    )


def race_id_parts(c) -> tuple[Column, Column, Column]:
    """Track, race date and race number read back from a race id."""
    rid = _col(c)
    ok = rid.rlike(RACE_ID_PATTERN)
    track = F.when(ok, F.regexp_extract(rid, RACE_ID_PATTERN, 1))
    day = F.when(ok, F.try_to_date(F.regexp_extract(rid, RACE_ID_PATTERN, 2), "yyyy-MM-dd"))
    number = F.when(ok, F.regexp_extract(rid, RACE_ID_PATTERN, 3).try_cast("int"))
    return track, day, number


def card_file_date(c) -> Column:
    """Race date encoded in a card file name."""
    f = F.trim(_col(c))
    return F.when(f.rlike(CARD_FILE_PATTERN), F.try_to_date(F.regexp_extract(f, CARD_FILE_PATTERN, 1), "yyyyMMdd"))


def card_file_track(c) -> Column:
    """Track code encoded in a card file name, upper-cased."""
    f = F.trim(_col(c))
    return F.when(f.rlike(CARD_FILE_PATTERN), F.upper(F.regexp_extract(f, CARD_FILE_PATTERN, 2)))


def strip_dead_heat(c) -> Column:
    """Trimmed name without a leading ``dh-`` in any case."""
    t = F.trim(_col(c))
    return F.trim(F.regexp_replace(t, r"(?i)^dh-", ""))


def is_dead_heat(c) -> Column:
    """True when the trimmed name starts with ``dh-`` in any case."""
    return F.coalesce(F.lower(F.trim(_col(c))).startswith("dh-"), F.lit(False))


def horse_key(c) -> Column:
    """Match key of a horse name.

    Drops a ``dh-`` prefix, lower-cases, folds curly apostrophes, keeps only
    ``a-z``, ``0-9``, apostrophe and space, collapses spaces and trims.  The key
    is idempotent, and case and spacing do not change it.
    """
    t = F.lower(strip_dead_heat(c))
    t = F.translate(t, CURLY_APOSTROPHES, "'" * len(CURLY_APOSTROPHES))
    t = F.regexp_replace(t, r"[^a-z0-9' ]", "")
    t = F.trim(F.regexp_replace(t, r" +", " "))
    return F.when(t != "", t)


def full_name(*parts) -> Column:
    """Name parts that are non-NULL and non-empty after trimming, joined by one space."""
    joined = F.concat_ws(" ", *[blank_to_null(p) for p in parts])
    return F.when(joined != "", joined)


def surname(c) -> Column:
    """Surname of a ``Surname, First`` or ``Surname First`` name."""
    t = F.trim(_col(c))
    before_comma = F.trim(F.substring_index(t, ",", 1))
    first_word = F.split_part(t, F.lit(" "), F.lit(1))
    s = F.when(F.instr(t, ",") > 0, before_comma).otherwise(first_word)
    return F.when(s != "", s)


def collapse_spaces_lower(c) -> Column:
    """Trimmed, inner spaces collapsed, lower-cased text; empty gives NULL."""
    t = F.lower(F.trim(F.regexp_replace(_col(c), r"\s+", " ")))
    return F.when(t != "", t)
