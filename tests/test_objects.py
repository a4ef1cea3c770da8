"""Decoding word dumps: one bad document is reported and leaves the others alone."""

import json

import pytest

from tallyframe.sources.objects import decode_pdf_documents, decode_word_dumps, document_scan, object_listing

GOOD = '{"pages":[{"page":1,"words":[["Дата",1.5,20],["12",3,4.25]]},{"page":2,"words":[]}]}'
#: Deliberately damaged dumps, made up for this test.
BAD = {
    "junk after the end": GOOD + " junk",
    "second value": GOOD + "," + GOOD,
    "number as text": GOOD.replace('"12"', "12"),
    "position as text": GOOD.replace("1.5", '"x0"'),
    "numeric position as text": GOOD.replace("1.5", '"1.5"'),
    "truncated": GOOD[:-9],
    "two values": GOOD.replace(",4.25", ""),
    "null word": GOOD.replace('["12",3,4.25]', "null"),
    "no pages": "{}",
    "not an object": "[1]",
    "empty": "",
}


@pytest.fixture(scope="module")
def decoded(spark):
    rows = [("good", GOOD.encode()), ("binary", b"\xff\xfe\x00"), *((name, text.encode()) for name, text in BAD.items())]
    return decode_word_dumps(spark.createDataFrame(rows, "source_file string, content binary"))


def test_words_keep_page_place_and_text(decoded):
    rows = sorted(tuple(r) for r in decoded[0].collect())
    assert rows == [("good", 1, 1, "Дата", 1.5, 20.0), ("good", 1, 2, "12", 3.0, 4.25)]


def test_each_bad_document_is_reported(decoded):
    assert {r.source_file: r.reason for r in decoded[1].collect()} == {"binary": "not_utf8", **dict.fromkeys(BAD, "not_word_dump")}


def test_words_equal_those_of_a_plain_parser(spark, data_dir):
    blobs = spark.read.parquet(f"{data_dir}/sf0.01/statement_blobs.parquet")
    words, bad = decode_word_dumps(blobs)
    reported = {r.source_file for r in bad.collect()}
    wanted, broken = [], set()
    for name, content in blobs.select("source_file", "content").collect():
        try:
            pages = json.loads(bytes(content).decode())["pages"]
        except ValueError:
            broken.add(name)
            continue
        wanted += [(name, p["page"], i, *w) for p in pages for i, w in enumerate(p["words"], 1)]
    assert sorted(tuple(r) for r in words.collect()) == sorted(wanted)
    assert reported == broken
    assert wanted


#: Stands in for the optional PDF package; made up for this test.
PDF_STUB = """
class open:
    def __init__(self, data):
        text = data.read().decode("ascii")
        if not text.startswith("%PDF"):
            raise ValueError("damaged")
        self.pages = [Page(line) for line in text.split("\\n")[1:]]
    def __enter__(self):
        return self
    def __exit__(self, *error):
        pass

class Page:
    def __init__(self, line):
        self.line = line
    def extract_words(self, **options):
        return [{"text": w, "x0": i, "top": 7} for i, w in enumerate(self.line.split())]
"""


def test_damaged_pdf_leaves_the_others_alone(spark, tmp_path):
    stub = tmp_path / "pdfplumber.py"
    stub.write_text(PDF_STUB)
    spark.sparkContext.addPyFile(str(stub))
    rows = [("a", b"%PDF\nx y\nz"), ("b", b"junk"), ("c", b"\xff"), ("d", b"%PDF\nlast")]
    words, bad = decode_pdf_documents(spark.createDataFrame(rows, "source_file string, content binary").coalesce(1))
    assert sorted(tuple(r) for r in words.collect()) == [
        ("a", 1, 1, "x", 0.0, 7.0), ("a", 1, 2, "y", 1.0, 7.0), ("a", 2, 1, "z", 0.0, 7.0), ("d", 1, 1, "last", 0.0, 7.0)]
    assert sorted(tuple(r) for r in bad.collect()) == [("b", "not_pdf"), ("c", "not_pdf")]


def test_every_file_is_listed_and_read_by_its_exact_name(spark, tmp_path):
    files = {"a/b [1].pdf": b"one", "_hidden/_x": b"22", "a/.x": b"333", "empty.pdf": b"", "ж/é, %20.PDF": b"4444"}
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(content)
    listing = object_listing(spark, str(tmp_path))
    assert {r["key"]: r["size"] for r in listing.collect()} == {name: len(content) for name, content in files.items()}
    assert min(r["last_modified"] for r in listing.collect()).year > 2020
    keys = listing.select("key").unionAll(spark.createDataFrame([("a/*",), ("a",), ("none",)], "key string"))
    assert {r["source_file"]: bytes(r["content"]) for r in document_scan(f"file:{tmp_path}/", keys).collect()} == files


def test_empty_folder_has_no_objects(spark, tmp_path):
    assert object_listing(spark, str(tmp_path)).count() == 0
