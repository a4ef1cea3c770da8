"""Finding known licences by a digest of their whole canonical text.

Case, punctuation, line breaks, copyright lines and some spellings do not change
what a licence says. They are levelled out before a text is reduced to one digest,
so a join on digests finds every copy. Each document is looked up as a whole and line
by line, because short licence notices stand on a line of their own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.tokens import NOT_ALNUM, chunks, hashed_words, run_hashes

#: Spellings that mean the same.
EQUIVALENT = {
    "licence": "license", "licences": "licenses", "licenced": "licensed", "sublicence": "sublicense", "gnu": "",
    "noncommercial": "nc", "organisation": "organization", "merchantibility": "merchantability", "v2": "2", "v3": "3",
    "version": "", "the": "", "http": "https",
}
#: Lines that begin so name a holder, not terms, unless one of the words of TERMS follows.
COPYRIGHT = ("copyright", "©")
TERMS = ("holder", "holders", "notice", "notices", "owner", "owners", "ownership", "law", "laws", "license", "licenses", "disclaimer",
         "permission", "interest", "interests", "statement", "statements", "treaty", "doctrines", "and", "or", "on", "of", "in", "if", "is", "are")

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF
CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

#: Licence id to its name in notices.
NAMES = {
    "BSD-2-Clause": "BSD 2-Clause License", "BSD-3-Clause": "BSD 3-Clause License", "CC0-1.0": "CC0 1.0 Universal",
    "GPL-2.0": "GNU General Public License, version 2", "LGPL-2.1": "GNU Lesser General Public License, version 2.1",
    "LGPL-3.0": "GNU Lesser General Public License, version 3", "MPL-2.0": "Mozilla Public License, version 2.0", "Unlicense": "Unlicense",
}
#: Licence id to short texts that are or declare it; the long ones are files in license_texts.
KNOWN: dict[str, tuple[str, ...]] = {
    "MIT": (MIT, f"MIT License\n{MIT}", f"The MIT License (MIT)\n{MIT}", "MIT License", "Released under the MIT License.",
            "Licensed under the MIT License."),
    "ISC": (ISC, f"ISC License\n{ISC}", "Licensed under the ISC License."),
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0.", "Apache License, Version 2.0",
                   "Released under the Apache License, Version 2.0."),
    "GPL-3.0": ("This work is licensed under the GNU General Public License, version 3.",
                "Licensed under the GNU General Public License, version 3.", "GNU General Public License, version 3"),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0.", "This work is licensed under CC BY-NC 4.0."),
    "CC-BY-4.0": ("Licensed under CC BY 4.0.", "This work is licensed under CC BY 4.0."),
}


def _word_hash(word: str) -> np.uint64:
    data = np.frombuffer(word.encode(), np.uint8)
    return hashed_words(data, np.array([0, len(data)]), NOT_ALNUM)[0][0]


_SPELLINGS = sorted((_word_hash(a), _word_hash(b) if b else np.uint64(0)) for a, b in EQUIVALENT.items())
_FROM, _TO = (np.array(x, np.uint64) for x in zip(*_SPELLINGS, strict=True))
_HOLDER, _TERMS = (np.array([_word_hash(w) for w in words], np.uint64) for words in (COPYRIGHT, TERMS))
_RESERVED = [_word_hash(w) for w in ("all", "rights", "reserved")]


def _names_holder(hashes: np.ndarray, firsts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Whether lines, each given by its first word and number of words, name a holder or only reserve all rights."""
    words = [hashes[np.minimum(firsts + i, len(hashes) - 1)] for i in range(3)]
    reserved = (counts == 3) & np.all([word == wanted for word, wanted in zip(words, _RESERVED, strict=True)], axis=0)
    return reserved | (np.isin(words[0], _HOLDER) & (counts > 1) & ~np.isin(words[1], _TERMS))


def canonical_digests(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Digest of each text, digest of each line, and the text that each line belongs to; 0 where no words are left."""
    lines = np.union1d(np.flatnonzero(data == 10), offsets)
    lines = np.append(lines[lines < len(data)], len(data)) if len(data) else np.zeros(1, np.int64)
    hashes, counts = hashed_words(data, lines, NOT_ALNUM)
    line = np.repeat(np.arange(len(counts)), counts)
    firsts = (np.cumsum(counts) - counts)[counts > 0]
    holder = np.zeros(len(counts), bool)
    holder[counts > 0] = _names_holder(hashes, firsts, counts[counts > 0])
    at = np.minimum(np.searchsorted(_FROM, hashes), len(_FROM) - 1)
    hashes = np.where(_FROM[at] == hashes, _TO[at], hashes)
    kept = (hashes != 0) & ~holder[line]
    hashes, line = hashes[kept], line[kept]
    ends = np.searchsorted(line, np.arange(len(counts)), "right")
    starts = np.searchsorted(line, np.arange(len(counts)), "left")
    first_line = np.searchsorted(lines[:-1], offsets)
    bounds = np.append(starts, len(hashes))[np.minimum(first_line, len(counts))]

    def digest(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.where(b > a, run_hashes(hashes, a, b), np.uint64(0))

    return digest(bounds[:-1], bounds[1:]), digest(starts, ends), np.searchsorted(offsets, lines[:-1], "right") - 1


def known_licenses() -> dict[str, tuple[str, ...]]:
    """All texts known here: those of KNOWN, the whole texts in license_texts, and notices with the names of NAMES.

    Terms are also known without the advice on using them that follows their end, and lists with and without numbers.
    """
    out = {name: list(texts) for name, texts in KNOWN.items()}
    for name, title in NAMES.items():
        out[name] = [title, *(f"{start} the {title}." for start in ("Licensed under", "Released under", "This work is licensed under"))]
    for file in resources.files(__package__).joinpath("license_texts").iterdir():
        name, text = file.name.removesuffix(".txt"), file.read_text(encoding="utf-8")
        texts = [text, re.sub(r"(?m)^[0-9]\. ", "", text)] if name.startswith("BSD") else [text]
        texts += [found[0] for found in [re.match(r"(?s).*?END OF TERMS AND CONDITIONS", text)] if found]
        texts += [text[:text.index("For more information")]] if name == "Unlicense" else []
        out.setdefault(name, []).extend([*texts, *(f"{NAMES[name]}\n{t}" for t in texts if name in NAMES)])
    return {name: tuple(texts) for name, texts in out.items()}


def read_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence texts of a folder, one file each, named by the licence id and .txt: columns license and text."""
    name = F.regexp_replace(F.element_at(F.split("_metadata.file_name", "/"), -1), r"\.txt$", "")
    return spark.read.text(folder, wholetext=True).select(name.alias("license"), F.col("value").alias("text"))


def license_digests(known: dict[str, tuple[str, ...]]) -> list[tuple[int, str]]:
    """Digest and licence id of each known text."""
    out = {}
    for name, texts in known.items():
        for _, _, data, offsets in chunks(pa.array(list(texts))):
            out |= dict.fromkeys(canonical_digests(data, offsets)[0].view(np.int64).tolist(), name)
    return sorted(out.items())


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, data, offsets in chunks(batch["text"]):
            whole, lines, owner = canonical_digests(data, offsets)
            some = lines != 0
            rows = np.concatenate([np.arange(last - first), owner[some]]) + first
            yield pa.record_batch([
                batch["row"].take(pa.array(rows)), pa.array(np.concatenate([whole, lines[some]]).view(np.int64)),
                pa.array(np.arange(len(rows)) < last - first)], ["row", "digest", "whole"])


def find_licenses(documents: DataFrame, known: dict[str, tuple[str, ...]] | DataFrame | None = None) -> DataFrame:
    """Known licences that each document is or declares.

    documents needs doc_id and text; other columns are ignored. known is a table with
    license and text, or a dict; without it those of known_licenses count. Returns one row for
    each different pair of doc_id and text: doc_id, license (of the whole text, else
    null) and notices (sorted ids of licences that a line declares). Null and empty
    texts have none.
    """
    if isinstance(known, DataFrame):
        digested = known.select(F.col("license").alias("row"), "text").mapInArrow(_digests, "row string, digest long, whole boolean")
        table = digested.where("whole and digest != 0").select("digest", F.col("row").alias("license")).distinct()
    else:
        table = documents.sparkSession.createDataFrame(license_digests(known or known_licenses()), "digest long, license string")
    row = F.struct("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"))
    texts = documents.select(row.alias("row"), "text")
    digests = texts.mapInArrow(_digests, f"row {texts.schema['row'].dataType.simpleString()}, digest long, whole boolean")
    met = digests.join(F.broadcast(table), "digest", "left").where("whole or license is not null")  # the list of licences is an argument
    return met.groupBy("row").agg(
        F.max(F.when(F.col("whole"), F.col("license"))).alias("license"),
        F.sort_array(F.collect_set(F.when(~F.col("whole"), F.col("license")))).alias("notices")).select("row.doc_id", "license", "notices")
