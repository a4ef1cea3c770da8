"""Scalar text functions of statement words, as native Column expressions.

None of them needs a Python UDF, so they stay inside whole-stage codegen.
Python's ``\\s`` and ``str.strip`` are Unicode-aware; Java regexes need the
``(?U)`` flag to match no-break and thin spaces the same way.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# U+0138 (kra) is printed in place of the Cyrillic "к" by the statement fonts.
KRA = "ĸ"
NBSP = " "
# Two ASCII digits, a dot, two digits, a dot and four digits.
DATE_PATTERN = r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4}\z"
# A number after the rouble sign split: digits with at most one dot.
NUMBER_PATTERN = r"^([0-9]+\.?[0-9]*|\.[0-9]+)\z"
RUBLE = "₽"
# Every character with the Unicode property White_Space.
WHITESPACE = "\t\n\v\f\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _replace(c: Column, old: str, new: str) -> Column:
    """Each character of ``old`` by the one of ``new`` at its place. Most words hold none,
    and searching for a few characters is much faster than translating every one."""
    for a, b in zip(old, new, strict=True):
        c = F.replace(c, F.lit(a), F.lit(b))
    return c


def strip_unicode(c: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def normalize_tokens(c: Column | str) -> Column:
    """Matching form of a word: NULL as '', stripped, lower-cased, kra as 'к', 'ё' as 'е'."""
    stripped = strip_unicode(F.coalesce(_col(c), F.lit("")))
    return _replace(F.lower(stripped), KRA + "ё", "ке")


def clean_text(c: Column | str) -> Column:
    """Display form of a text: kra repaired, whitespace collapsed and trimmed,
    no whitespace before a comma or after a hyphen."""
    text = _replace(F.coalesce(_col(c), F.lit("")), KRA + NBSP, "к ")
    text = F.regexp_replace(text, r"(?U)\s+", " ")
    text = F.replace(F.trim(text), F.lit(" ,"), F.lit(","))
    return F.replace(text, F.lit("- "), F.lit("-"))


def parse_amounts(c: Column | str) -> Column:
    """First valid number among the rouble-sign-separated parts, as decimal(12,2).

    Each part keeps only ASCII digits, ',', '.' and whitespace; ASCII spaces are
    then dropped and ',' read as '.'. Signs vanish with the other characters.
    The first part that is a number wins and is rounded half away from zero to
    cents; a value too large for decimal(12,2) gives NULL.
    """
    parts = F.split(F.coalesce(_col(c), F.lit("")), RUBLE, -1)
    digits = F.transform(
        parts,
        lambda p: F.replace(
            F.replace(F.regexp_replace(p, r"(?U)[^0-9,.\s]", ""), F.lit(" "), F.lit("")),
            F.lit(","),
            F.lit("."),
        ),
    )
    valid = F.filter(digits, lambda p: p.rlike(NUMBER_PATTERN))
    return _to_money(F.try_element_at(valid, F.lit(1)))


def _to_money(c: Column) -> Column:
    return c.try_cast("decimal(12,2)")


def is_date(c: Column | str) -> Column:
    """True when the whole text is dd.mm.yyyy in ASCII digits (no trimming)."""
    return F.coalesce(_col(c).rlike(DATE_PATTERN), F.lit(False))


def parse_dates(c: Column | str) -> Column:
    """The date of a dd.mm.yyyy text, or NULL when it is not one or does not exist."""
    text = _col(c)
    year = F.substring(text, 7, 4)
    return F.when(
        is_date(text) & (year != F.lit("0000")),
        F.try_to_date(text, "dd.MM.yyyy"),
    )


def primary_category(c: Column | str) -> Column:
    """First item of a ', '-joined category list; the whole value when it has none."""
    return F.split_part(_col(c), F.lit(", "), F.lit(1))
