"""Statement documents in a folder or object store: listing, choosing, reading
bytes and decoding them into positioned words.

Tasks list and read the storage themselves. Spark's own file source would skip
empty files and names starting with ``_`` or ``.``, and gather every key on the driver.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from functools import reduce

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A word dump: {"pages": [{"page": n, "words": [[text, x0, top], ...]}]}. Variants keep text and numbers apart.
WORD_DUMP_SCHEMA = "pages array<struct<page:int, words:array<array<variant>>>>"
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _storage(root: str) -> tuple[fs.FileSystem, str]:
    """The storage that holds ``root``, and the path there. Local paths are taken as they are written."""
    if root.startswith("file:") or "://" not in root:
        return fs.LocalFileSystem(), "/" + root.removeprefix("file:").strip("/")
    store, path = fs.FileSystem.from_uri(root)
    return store, path.rstrip("/")


def _list_folders(root: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, top = _storage(root)
        for folder in itertools.chain.from_iterable(b["key"].to_pylist() for b in batches):
            found = store.get_file_info(fs.FileSelector(f"{top}/{folder}".rstrip("/")))
            yield pa.RecordBatch.from_arrays([
                pa.array([f.path[len(top) + 1:] for f in found], pa.string()), pa.array([f.type == fs.FileType.Directory for f in found], pa.bool_()),
                pa.array([f.size for f in found], pa.int64()), pa.array([f.mtime_ns and f.mtime_ns // 1000 for f in found], pa.int64()),
            ], ["key", "is_folder", "size", "micros"])

    return entries


def object_listing(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root``, whatever its name: key (relative, '/'-separated), size, last_modified.

    Folders are listed level by level, each by one task; no key passes through the driver.
    """
    levels, folders = [], spark.createDataFrame([("",)], "key string")
    while not levels or not folders.isEmpty():
        found = folders.repartition("key").mapInArrow(_list_folders(root), "key string, is_folder boolean, size bigint, micros bigint").checkpoint()
        levels.append(found.filter(~F.col("is_folder")))
        folders = found.filter("is_folder").select("key")
    return reduce(DataFrame.unionAll, levels).select("key", "size", F.timestamp_micros("micros").alias("last_modified"))


def latest_object(listing: DataFrame) -> DataFrame:
    """The most recently modified object; ties go to the smallest key.

    Raises on an empty listing rather than returning no rows.
    """
    top = listing.orderBy(F.col("last_modified").desc(), F.col("key").asc()).limit(1)
    if top.isEmpty():
        raise ValueError("the object listing is empty: there is no statement to load")
    return top


def _read_documents(root: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, top = _storage(root)
        for key in itertools.chain.from_iterable(b["key"].to_pylist() for b in batches):
            if store.get_file_info(f"{top}/{key}").type == fs.FileType.File:
                with store.open_input_stream(f"{top}/{key}") as file:
                    yield pa.RecordBatch.from_arrays([pa.array([key]), pa.array([file.read()], pa.binary())], ["source_file", "content"])

    return contents


def document_scan(root: str, keys: DataFrame) -> DataFrame:
    """Bytes of the documents that ``keys`` (column ``key``) names under ``root``.

    Keys match literally; missing keys give no row. Each task opens its own documents, one at a time, so neither a
    list of keys nor a listing of the folder is needed.
    """
    named = keys.select("key").distinct()
    return named.mapInArrow(_read_documents(root), "source_file string, content binary")


def decode_word_dumps(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decode JSON word dumps into (words, undecodable).

    ``words`` has one row per word: source_file, page, word_seq (1-based
    position in the page's list), text, x0, top. ``undecodable`` lists the
    documents that are not valid UTF-8 JSON of the word-dump shape, with a
    reason; they contribute no words. Decoding is a native JSON parse, so it
    runs in the JVM next to the scan.
    """
    text = F.col("content").cast("string")
    # The parser stops after the first whole value. A field behind the dump is reached only if nothing else follows it.
    size = F.octet_length("content").cast("string")
    framed = F.concat(F.lit('{"dump":'), text, F.lit(',"size":'), size, F.lit("}"))
    parsed = documents.select(
        "source_file",
        F.is_valid_utf8(text).alias("_utf8"),
        F.from_json(framed, f"dump struct<{WORD_DUMP_SCHEMA}>, size string", STRICT_JSON).alias("_framed"),
        size.alias("_size"),
    ).select("source_file", "_utf8", F.when(F.col("_framed.size") == F.col("_size"), F.col("_framed.dump")).alias("_doc"))

    def is_number(value):
        return F.schema_of_variant(value).rlike("^(BIGINT|DOUBLE|DECIMAL)")

    def bad_word(w):
        right = (F.schema_of_variant(F.get(w, F.lit(0))) == "STRING") & is_number(F.get(w, F.lit(1))) & is_number(F.get(w, F.lit(2)))
        return ~F.coalesce((F.size(w) == 3) & right, F.lit(False))

    pages = F.col("_doc.pages")
    bad_shape = (
        pages.isNull()
        | F.exists(pages, lambda p: p["page"].isNull() | p["words"].isNull())
        | F.exists(pages, lambda p: F.exists(p["words"], bad_word))
    )
    reason = F.when(~F.col("_utf8"), F.lit("not_utf8")).when(bad_shape, F.lit("not_word_dump"))
    checked = parsed.withColumn("reason", reason)
    undecodable = checked.filter(F.col("reason").isNotNull()).select("source_file", "reason")
    good = checked.filter(F.col("reason").isNull())
    words = (
        good.select("source_file", F.explode("_doc.pages").alias("p"))
        .select("source_file", F.col("p.page").alias("page"), F.posexplode("p.words").alias("pos", "w"))
        .select(
            "source_file",
            "page",
            (F.col("pos") + 1).cast("int").alias("word_seq"),
            F.col("w")[0].cast("string").alias("text"),
            F.col("w")[1].cast("double").alias("x0"),
            F.col("w")[2].cast("double").alias("top"),
        )
    )
    return words, undecodable


def decode_pdf_documents(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decode PDF bytes into (words, undecodable), as decode_word_dumps does.

    Requires the optional ``pdfplumber`` package on the executors; words are
    extracted with text flow and without blank characters, and each page's word
    order becomes word_seq. A damaged document is listed with reason ``not_pdf``,
    gives no words and leaves the others alone.
    """

    def decode(batches):
        import io

        import pandas as pd
        import pdfplumber

        def words_of(content):
            with pdfplumber.open(io.BytesIO(content)) as pdf:
                return [
                    (number, seq, w["text"], float(w["x0"]), float(w["top"]))
                    for number, page in enumerate(pdf.pages, start=1)
                    for seq, w in enumerate(page.extract_words(use_text_flow=True, keep_blank_chars=False), start=1)
                ]

        for batch in batches:
            for source_file, content in zip(batch["source_file"], batch["content"]):
                try:
                    rows = [(source_file, *word, None) for word in words_of(content)]
                except MemoryError:
                    raise
                except Exception:  # damaged files raise errors of many kinds
                    rows = [(source_file, None, None, None, None, None, "not_pdf")]
                yield pd.DataFrame(rows, columns=[*names, "reason"])

    names = ["source_file", "page", "word_seq", "text", "x0", "top"]
    schema = "source_file string, page int, word_seq int, text string, x0 double, top double, reason string"
    decoded = documents.select("source_file", "content").mapInPandas(decode, schema).checkpoint()
    return decoded.where("reason is null").select(names), decoded.where("reason is not null").select("source_file", "reason")
