"""Layout reconstruction on a hand-traced statement."""

from collections import Counter

from pyspark.sql import functions as F

from tallyframe.operators.layout import StatementLayout, cell_phrases_expr
from tallyframe.operators.scan import count_before_page
from tallyframe.profile import LayoutProfile

from . import statement_fixture as fx


def extracted(spark, rows, **profile):
    df = spark.createDataFrame(rows, fx.SCHEMA)
    layout = StatementLayout(df, LayoutProfile(**profile)) if profile else StatementLayout(df)
    out = layout.extract_transactions.orderBy("source_file", "row_seq").collect()
    return layout, [
        (r.kind, r.date and r.date.isoformat(), r.payee, r.category, r.description, r.envelope,
         r.amount and str(r.amount))
        for r in out
    ]


def test_golden_statement(spark):
    layout, rows = extracted(spark, fx.words())
    assert rows == fx.EXPECTED
    bounds = sorted((r.page, r.header_top, r.lower, r.kind) for r in layout.block_bounds.collect())
    assert bounds == [(1, 80.0, 170.0, "expense"), (1, 320.0, 700.0, "income"), (2, 40.0, 1e9, "income")]
    edges = sorted({(r.left, r.right) for r in layout.column_intervals.collect()})
    assert edges == [(0.0, 110.0), (110.0, 210.0), (210.0, 310.0), (310.0, 410.0), (410.0, 470.0), (470.0, 1e9)]


def test_row_numbers_run_through_the_document(spark):
    layout, _ = extracted(spark, fx.words())
    assert [r.row_seq for r in layout.row_anchors.orderBy("page", "top").collect()] == [1, 2, 3, 4]


def test_only_headers_titles_and_totals_are_kept_as_lines(spark):
    layout, _ = extracted(spark, fx.words())
    kept = sorted((r.page, r.line_top) for r in layout.lines.collect())
    assert kept == [(1, 50), (1, 80), (1, 170), (1, 200), (1, 220), (1, 300), (1, 320), (1, 700), (2, 40)]


def test_word_between_two_rows_joins_the_upper_one(spark):
    _, rows = extracted(spark, fx.words(extra=[(1, 115, [("сдача", 330)]), (1, 116, [("мелочь", 310)])]))
    assert [r[4] for r in rows[:2]] == ["хлеб свежий сдача", "мелочь"]


def test_title_word_in_a_data_row_ends_the_block(spark):
    _, rows = extracted(spark, fx.words(extra=[(1, 130, [("перевод", 310)])]))
    assert [r[1] for r in rows] == ["2024-03-01", "2024-03-05", "2024-03-06"]


def test_second_word_in_the_date_cell_gives_no_date(spark):
    _, rows = extracted(spark, fx.words(extra=[(1, 110, [("12:30", 40)])]))
    assert rows[0][1] is None and rows[1][1] == "2024-03-02"


def test_results_do_not_depend_on_chunking_or_partitions(spark):
    base = extracted(spark, fx.words() + fx.words(source_file="second.pdf"))[1]
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = extracted(spark, fx.words() + fx.words(source_file="second.pdf"), pages_per_chunk=1)[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert base == other and len(base) == 8


def test_unextracted_dates_have_reasons(spark):
    layout, _ = extracted(spark, fx.words())
    got = sorted((r.text, r.reason) for r in layout.unextracted_date_words.collect())
    assert got == [("03.03.2024", "skipped_section"), ("07.03.2024", "page_without_header")]


def test_phrases_keep_first_and_join_pieces(spark):
    words = [("Еда,", 1.0), (",", 2.0), ("Кафе-", 3.0), ("бар,", 4.0), ("Еда", 5.0)]
    df = spark.createDataFrame(
        [([{"column": "category", "top": 100.0, "x0": x, "word_seq": i, "text": t} for i, (t, x) in
           enumerate(words)],)],
        "w array<struct<column:string, top:double, x0:double, word_seq:int, text:string>>",
    )
    assert df.select(cell_phrases_expr(F.col("w")).alias("c")).first()["c"] == "Еда, Кафе- бар"


def test_page_coverage_counts_pages_headers_and_rows(spark):
    layout, _ = extracted(spark, fx.words() + fx.words(source_file="second.pdf"))
    got = sorted(tuple(r) for r in layout.page_coverage.collect())
    assert got == [(f, 3, 2, 6, 4, 4 / 6) for f in ("golden.pdf", "second.pdf")]


def test_page_coverage_of_a_statement_without_dates(spark):
    layout, _ = extracted(spark, [r for r in fx.words() if r[1] == 3 and not r[3][:1].isdigit()])
    rows = layout.page_coverage.collect()
    assert [(r.pages, r.pages_with_header, r.date_words, r.rows, r.row_share) for r in rows] == [(1, 0, 0, 0, None)]


def test_page_coverage_agrees_with_rows_and_lost_dates(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        words = spark.read.parquet(f"{data_dir}/{folder}/statement_words.parquet")
        layout = StatementLayout(words)
        rows = Counter(r.source_file for r in layout.extract_transactions.select("source_file").collect())
        lost = Counter(r.source_file for r in layout.unextracted_date_words.select("source_file").collect())
        pages = words.select("source_file", "page").distinct().toPandas().groupby("source_file").size()
        cov = layout.page_coverage.collect()
        assert sorted(r.source_file for r in cov) == sorted(pages.index)
        for r in cov:
            assert r.pages == pages[r.source_file]
            assert r.rows == rows[r.source_file]
            assert r.date_words == rows[r.source_file] + lost[r.source_file]


def test_printed_totals_against_rows_above_them(spark):
    """A made-up statement: rows before, between and after totals, one of them on the next page."""
    header = [("Дата", 10), ("Контрагент", 60), ("Категория", 120), ("Описание", 180), ("Наличность", 240), ("Сумма", 300)]
    pages = {1: [("title", 20), ("header", 40), ("5,00", 60), ("7,50", 90), ("total 12,50", 120)], 2: [("title", 20), ("header", 40), ("3,00", 60)],
             3: [("total 4,00", 15), ("title", 20), ("header", 40), ("9,00", 60), ("total", 100), ("title", 110), ("header", 130), ("1,00", 150)]}
    words = []
    for page, lines in pages.items():
        found = []
        for what, top in lines:
            if what == "title":
                found.append(("Расход", 10, top))
            elif what == "header":
                found += [(text, x, top) for text, x in header]
            elif what.startswith("total"):
                found += [("Итого", 10, top), *[(f"{amount} ₽", 300, top) for amount in what.split()[1:]]]
            else:
                found += [("01.02.2024", 10, top), ("Лавка", 60, top), (f"{what} ₽", 300, top)]
        words += [("doc", page, i + 1, text, float(x), float(top)) for i, (text, x, top) in enumerate(found)]
    table = spark.createDataFrame(words, "source_file string, page int, word_seq int, text string, x0 double, top double")
    found = {tuple(r)[1:3]: tuple(None if v is None else float(v) for v in tuple(r)[3:]) for r in StatementLayout(table).printed_totals_check.collect()}
    assert found == {(1, 120): (12.5, 12.5, 2, 1), (3, 15): (4, 3, 1, 0), (3, 100): (None, 9, 1, 0), (None, None): (None, 1, 1, 0)}


def test_words_find_their_row_without_being_sorted(spark):
    layout = StatementLayout(spark.createDataFrame(fx.words(), fx.SCHEMA))
    plan = layout.nearest_anchor._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" not in plan
    assert layout.nearest_anchor.filter("row_seq = 1").count() == 12


def test_amounts_are_read_from_few_words(spark):
    layout = StatementLayout(spark.createDataFrame(fx.words(extra=[(1, 131, [("около", 500)])]), fx.SCHEMA))
    whole = {(r.row_seq, r.amount) for r in layout.extract_transactions.collect()}
    assert {(r.row_seq, r.amount) for r in layout._amounts.collect()} == whole
    assert "RLIKE(text" in layout._amounts._jdf.queryExecution().optimizedPlan().toString()


def test_words_are_not_sorted_to_find_their_block(spark):
    layout = StatementLayout(spark.createDataFrame(fx.words(), fx.SCHEMA))
    plan = layout.block_body._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def test_two_dates_at_one_place_and_a_copied_word(spark):
    """The first date takes the words up to the next row; a copy of a date word counts as an anchor but not as a row."""
    words = fx.words(extra=[(1, 130, [("04.03.2024", 90)]), (1, 160, [("08.03.2024", 40), ("Рынок", 110)])])
    copied = [r for r in words if r[3] == "01.03.2024"]
    layout = StatementLayout(spark.createDataFrame(words + copied, fx.SCHEMA))
    assert [r.top for r in layout.row_anchors.orderBy("row_seq").collect()] == [100, 100, 130, 130, 160, 340, 60]
    payees = {r.row_seq: r.payee for r in layout.extract_transactions.collect()}
    assert payees == {1: "Лавка", 2: "Кофе-хаус", 3: None, 4: "Рынок", 5: "Фирма", 7: "Банк"}


def test_rows_on_earlier_pages_are_counted_across_chunks(spark):
    rows = spark.createDataFrame([("a", p) for p in (1, 1, 2, 5, 5, 5, 9)] + [("b", 4)], "source_file string, page int")
    for pages_per_chunk in (1, 4, 256):
        found = {(r.source_file, r.page): r.earlier for r in count_before_page(rows, "earlier", pages_per_chunk=pages_per_chunk).collect()}
        assert found == {("a", 1): 0, ("a", 2): 2, ("a", 5): 3, ("a", 9): 6, ("b", 4): 0}


def test_cells_of_one_column_group_only_its_words(spark):
    layout = StatementLayout(spark.createDataFrame(fx.words(), fx.SCHEMA))
    assert {w["column"] for row in layout._row_words(["envelope"]).collect() for w in row.words} == {"envelope"}
    paths = [r.envelope for r in layout.cell_line_path.orderBy("row_seq").collect()]
    assert paths == ["Карта", "Карта → Наличные", "Карта"]


def test_dates_and_amounts_are_those_of_the_extracted_rows(spark):
    # Made-up words: a time in a date cell, and a row without an amount.
    rows = fx.words(extra=[(1, 110, [("12:30", 40)]), (1, 360, [("08.03.2024", 40), ("Банк", 110)])])
    layout = StatementLayout(spark.createDataFrame(rows, fx.SCHEMA))
    wanted = ["source_file", "row_seq", "date", "amount"]
    found = layout.dates_and_amounts.orderBy("row_seq").collect()
    assert found == layout.extract_transactions.select(*wanted).orderBy("row_seq").collect()
    assert [r.row_seq for r in found if r.date is None or r.amount is None] == [1, 4]
    assert {w["column"] for r in layout._row_words(["date", "amount"]).collect() for w in r.words} == {"date", "amount"}
