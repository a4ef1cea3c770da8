"""Grouping the spellings of one counterparty.

People type a payee in upper or lower case, with and without spaces, with 'е' for
'ё', and with or without its legal form. Spellings with the same normal form are one
payee; no two spellings are compared with each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.text import normalize_tokens, strip_unicode

LEGAL_FORMS = ("ооо", "оао", "зао", "пао", "ао", "ип")


def alias_form(payee: Column) -> Column:
    """Normal form: lower case, 'ё' as 'е', without a legal form at the end and without whitespace."""
    text = normalize_tokens(payee)
    shorter = F.regexp_replace(text, rf"(?U)[\s,]+(?:{'|'.join(LEGAL_FORMS)})\z", "")
    kept = F.when(F.length(F.regexp_replace(shorter, r"(?U)[\s,]+", "")) > 0, shorter).otherwise(text)
    return F.regexp_replace(kept, r"(?U)\s+", "")


def payee_alias_groups(payees: DataFrame) -> DataFrame:
    """The member that each spelling in column payee belongs to, and how many rows use the spelling.

    A group's member is its most frequent spelling, of equally frequent ones the
    first in code point order, without outer whitespace. Blank payees give no row.
    """
    spellings = payees.where("payee is not null").groupBy("payee").agg(F.count("*").alias("rows"))
    formed = spellings.withColumn("form", alias_form(F.col("payee"))).where("form != ''")
    members = formed.groupBy("form").agg(F.min(F.struct(-F.col("rows"), F.col("payee").alias("payee"))).alias("top"))
    return formed.join(members, "form").select("payee", strip_unicode(F.col("top.payee")).alias("member"), "rows")
