"""Column helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def char_class(codes: Iterable[int]) -> str:
    """A regex class naming each character; Java tests such a class with one bit lookup."""
    return "[" + "".join(f"\\x{c:02x}" for c in codes) + "]"


WHITESPACE = char_class([0x20, *range(0x09, 0x0E)])
#: Everything below U+0080 that is neither a digit nor a letter.
NOT_ALNUM = char_class(c for c in range(0x80) if not chr(c).isalnum())


def split_words(text: Column, separators: str) -> Column:
    """The non-empty pieces between separators; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separators + "+"), "")


def lower_ascii(word: Column) -> Column:
    """Lower-case A-Z and nothing else."""
    return F.translate(word, UPPER, UPPER.lower())


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate value once and use it in body, also inside nested lambdas.

    A plain column reference may be replaced by its expression when plans are
    merged, which would compute an array again for every element of a loop.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def document_key(doc_id: str = "doc_id", text: str = "text") -> list[Column]:
    """Columns telling documents apart even where ids are null or repeated."""
    return [F.col(doc_id).alias("doc_id"), F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("text_key")]


def drop_keys(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Documents whose document_key is not among keys (doc_id, text_key)."""
    gone = keys.select(F.col("doc_id").alias("_gone_id"), F.col("text_key").alias("_gone_key"))
    text_key = F.xxhash64(F.coalesce(documents["text"], F.lit("")))
    match = documents["doc_id"].eqNullSafe(F.col("_gone_id")) & (text_key == F.col("_gone_key"))
    return documents.join(gone, match, "left_anti")
