"""Rebuilding transaction tables from the positioned words of statement pages.

The input is one table holding the words of every document:
(source_file, page, word_seq, text, x0, top). A first pass reduces the words to
lines on the way from the scan and keeps only headers, titles and totals. Their
blocks and columns form one short row per page, which a second pass joins to the
words. That join and everything after it works on whole pages, so the words are
shuffled once and never written. Document-wide scans see only headers and row
anchors, and are chunked by page (:mod:`tallyframe.operators.scan`) so that one
very large document still spreads over many tasks.

Pipeline, per page:

1. words are grouped into lines by round-half-even of ``top``;
2. header lines hold the date and amount column names; title lines name a
   section (expense, income or a skipped one); ``итого`` words mark totals;
3. each header takes the last title between the previous header and itself,
   otherwise the kind carried from the document's previous header;
4. a kept block spans from its header to the nearest header, title or totals
   marker below it; its body words are placed into the columns derived from
   the header words;
5. date-shaped words of the date column anchor transaction rows, every other
   body word joins the nearest anchor within the row tolerance;
6. each row's cells are rebuilt from its words and typed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.text import (
    KRA,
    NBSP,
    RUBLE,
    clean_text,
    is_date,
    normalize_tokens,
    parse_amounts,
    parse_dates,
)
from tallyframe.operators.scan import carry_last_through_document, count_before_page, rank_through_document
from tallyframe.profile import DEFAULT_PROFILE, LayoutProfile

PAGE = ["source_file", "page"]
BLOCK = ["source_file", "page", "header_top"]
TEXT_CELLS = ["date", "payee", "description", "amount"]


def _is_anchor() -> Column:
    """Whether a placed word starts a transaction row."""
    return (F.col("column") == F.lit("date")) & is_date(F.col("text"))


def _in_amount() -> Column:
    """Whether a word can change the amount read from a text that holds it. Dates are among these words."""
    return F.col("text").rlike(rf"(?U)[0-9,.{RUBLE}\s]")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed a single time, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _cell_words(words: Column, column: str) -> Column:
    """Words of one cell, in the order of the row's words: (top, x0, word_seq)."""
    return F.filter(words, lambda w: w["column"] == F.lit(column))


def cell_text_expr(cell_words: Column) -> Column:
    """Display text of a cell: its words joined by spaces and cleaned; '' is NULL."""
    joined = F.array_join(F.transform(cell_words, lambda w: w["text"]), " ")
    return _once(clean_text(joined), lambda text: F.when(text != F.lit(""), text))


def cell_line_path_expr(cell_words: Column) -> Column:
    """One label per line of the cell (lines by round-half-even of top), repeats
    and empty labels dropped, joined with ' → '."""
    def line_of(w: Column) -> Column:
        return F.rint(w["top"])

    def labelled(words: Column, lines: Column) -> Column:
        labels = F.transform(lines, lambda line: cell_text_expr(F.filter(words, lambda w: line_of(w) == line)))
        kept = F.array_distinct(F.filter(labels, lambda label: label.isNotNull()))
        return _once(F.array_join(kept, " → "), lambda text: F.when(text != F.lit(""), text))

    def path(words: Column) -> Column:
        # Most cells have a single line, whose label is the text of the cell.
        lines = F.array_distinct(F.transform(words, line_of))
        return _once(lines, lambda found: F.when(F.size(found) == 1, cell_text_expr(words)).otherwise(labelled(words, found)))

    return _once(cell_words, path)


def cell_phrases_expr(cell_words: Column) -> Column:
    """Phrases of a cell split after words ending in a comma, each word cleaned
    on its own, repeats dropped, joined with ', '."""
    def piece(raw: Column) -> Column:
        return F.struct(raw.rlike(r"(?U),\s*$").alias("ends"), clean_text(F.regexp_replace(raw, ",+$", "")).alias("piece"))

    def phrases(pieces: Column) -> Column:
        # A phrase starts with the first word and after every word that ends one.
        starts = F.filter(F.sequence(F.lit(0), F.size(pieces) - 1), lambda i: (i == 0) | F.get(pieces, i - 1)["ends"])

        def phrase(start: Column, k: Column) -> Column:
            end = F.coalesce(F.get(starts, k + 1), F.size(pieces))
            words = F.transform(F.slice(pieces, start + 1, end - start), lambda p: p["piece"])
            return F.array_join(F.filter(words, lambda w: w != F.lit("")), " ")

        kept = F.array_distinct(F.filter(F.transform(starts, phrase), lambda p: p != F.lit("")))
        return _once(F.array_join(kept, ", "), lambda text: F.when(text != F.lit(""), text))

    pieces = F.transform(cell_words, lambda w: _once(F.translate(w["text"], KRA + NBSP, "к "), piece))
    # Most cells have a single word, which is their only phrase.
    return _once(pieces, lambda found: F.when(F.size(found) == 1, F.when(found[0]["piece"] != F.lit(""), found[0]["piece"])).when(
        F.size(found) > 1, phrases(found)))


class StatementLayout:
    """Layout reconstruction of a words table; each attribute is one step.

    Attributes are lazily built DataFrames, so a query that needs only the
    header lines plans only the steps leading to them.
    """

    def __init__(self, words: DataFrame, profile: LayoutProfile = DEFAULT_PROFILE, materialize: bool = True):
        self.profile = profile
        self._words = words
        self._materialize = materialize

    def _shared(self, df: DataFrame) -> DataFrame:
        """Write a step that several later steps read to the checkpoint folder.

        This cuts the lineage, so later steps neither recompute it nor lose it
        with an executor; the written data keeps its partitioning.
        """
        return df.checkpoint(eager=True) if self._materialize else df

    # -- words and lines --------------------------------------------------

    @cached_property
    def words(self) -> DataFrame:
        """Words as read, with matching form and line."""
        return (
            self._words.select("source_file", "page", "word_seq", "text", "x0", "top")
            .withColumn("norm", normalize_tokens("text"))
            .withColumn("line_top", F.rint("top").cast("bigint"))
        )

    @cached_property
    def word_lines(self) -> DataFrame:
        return self.words.groupBy(*PAGE, "line_top").agg(
            F.array_sort(F.collect_set("norm")).alias("tokens"),
            F.count(F.lit(1)).cast("int").alias("n_words"),
            F.min_by("top", "word_seq").alias("first_top"),
        )

    @cached_property
    def lines(self) -> DataFrame:
        """Lines with a word that names a column or section or marks a total, and what these words say.

        Few words do, so only they are collected; of all others a line needs just the places of its first and leftmost word.
        """
        p = self.profile
        roles = {
            "header_date": [p.header_date_token], "header_amount": [p.header_amount_token],
            "expense": [p.expense_token], "income": [p.income_token], "transfer": p.skip_tokens,
            "sold": [p.skip_token_pair[0]], "asset": [p.skip_token_pair[1]], "total": [p.totals_token],
        }
        norm = F.col("norm")

        def says(*names: str) -> Column:
            found = [F.bool_or(norm.isin(*roles[name])) for name in names]
            return reduce(Column.__and__, found)

        column = F.try_element_at(F.create_map(*[F.lit(x) for kv in p.header_aliases.items() for x in kv]), norm)
        telling = norm.isin(*{*p.header_aliases, *(token for tokens in roles.values() for token in tokens)})
        if not p.dated_titles:
            telling = telling | is_date(F.col("text"))
        told = self.words.filter(telling).groupBy(*PAGE, "line_top").agg(
            F.collect_list(F.when(norm == F.lit(p.totals_token), F.col("top"))).alias("totals_tops"),
            F.collect_list(F.when(column.isNotNull(), F.struct("x0", "word_seq", column.alias("column")))).alias("names"),
            says("header_date", "header_amount").alias("is_header"),
            F.when(says("expense"), F.lit("expense"))
            .when(says("income"), F.lit("income"))
            .when(says("transfer"), F.lit(p.transfer_kind))
            .when(says("sold", "asset"), F.lit("skip")).alias("kind"),
            F.bool_or(is_date(F.col("text"))).alias("is_dated"),
        )
        is_title = ~F.col("is_header") if p.dated_titles else ~F.col("is_header") & ~F.col("is_dated")
        told = told.withColumn("title_kind", F.when(is_title, F.col("kind"))).drop("kind", "is_dated")
        told = told.filter(F.col("is_header") | F.col("title_kind").isNotNull() | (F.size("totals_tops") > 0))
        places = self.words.groupBy(*PAGE, "line_top").agg(
            F.min_by("top", "word_seq").alias("first_top"),
            F.min_by("top", F.struct("x0", "word_seq")).alias("left_top"),
        )
        return told.join(places, [*PAGE, "line_top"])

    @cached_property
    def header_lines(self) -> DataFrame:
        return self.lines.filter("is_header").select(*PAGE, "line_top", F.col("left_top").alias("header_top"))

    @cached_property
    def section_titles(self) -> DataFrame:
        return self.lines.filter(F.col("title_kind").isNotNull()).select(
            *PAGE, "line_top", F.col("first_top").alias("title_top"), F.col("title_kind").alias("kind")
        )

    @cached_property
    def totals_markers(self) -> DataFrame:
        return self.words.filter(F.col("norm") == F.lit(self.profile.totals_token)).select(
            *PAGE, "word_seq", "top"
        )

    # -- headers, kinds and block bounds ---------------------------------

    @cached_property
    def headers(self) -> DataFrame:
        """Every header with its lower bound, its own title kind and the kind
        carried through the document (source_file, page, header_top,
        lower, names, kind); names are its column names with their places.

        Lines are disjoint bands of ``top``, so every marker of a later line
        lies below every marker of an earlier one. A header's lower bound is
        the nearest marker below it on its own line (a totals word) or the
        first marker of the following lines. The titles a header consumes are
        those after the previous header line: lines are numbered into
        segments by the count of header lines above them.
        """
        far = F.lit(self.profile.far)
        header_y = F.when(F.col("is_header"), F.col("left_top"))
        title_y = F.when(F.col("title_kind").isNotNull(), F.col("first_top"))
        markers = F.filter(
            F.concat(F.array(header_y, title_y), F.col("totals_tops")), lambda y: y.isNotNull()
        )
        lines = self.lines.select(
            *PAGE, "line_top", "is_header", "title_kind",
            header_y.alias("header_top"), title_y.alias("title_top"), markers.alias("markers"), "names",
        ).filter(F.size("markers") > 0).withColumn("first_marker", F.array_min("markers"))
        down = Window.partitionBy(*PAGE).orderBy("line_top")
        above = down.rowsBetween(Window.unboundedPreceding, -1)
        # A running minimum from the bottom of the page up; a frame that only
        # grows keeps the window linear in the lines of a page.
        later = Window.partitionBy(*PAGE).orderBy(F.col("line_top").desc()).rowsBetween(
            Window.unboundedPreceding, -1
        )
        same_line_below = F.array_min(F.filter(F.col("markers"), lambda y: y > F.col("header_top")))
        lines = (
            lines.withColumn("next_marker", F.min("first_marker").over(later))
            .withColumn("segment", F.coalesce(F.sum(F.col("is_header").cast("int")).over(above), F.lit(0)))
            .withColumn("lower", F.coalesce(F.least(same_line_below, F.col("next_marker")), far))
        )
        headers = (
            lines.groupBy(*PAGE, "segment")
            .agg(
                F.max("header_top").alias("header_top"),
                F.max(F.when(F.col("is_header"), F.col("lower"))).alias("lower"),
                F.max_by("names", "header_top").alias("names"),
                F.max_by("title_kind", F.col("title_top")).alias("own_kind"),
            )
            .filter(F.col("header_top").isNotNull())
            .drop("segment")
        )
        # The carry scan reads the headers twice (rows and chunk summaries);
        # writing this small table once keeps the lines from being rebuilt.
        headers = self._shared(headers)
        return self._shared(
            carry_last_through_document(
                headers,
                value="own_kind",
                order=["page", "header_top"],
                out="kind",
                pages_per_chunk=self.profile.pages_per_chunk,
            )
        )

    @cached_property
    def kept_blocks(self) -> DataFrame:
        keep = [F.lit(k) for k in self.profile.keep_kinds]
        return self.headers.filter(F.col("kind").isin(*keep)).select(*BLOCK, "lower", "kind", "names")

    @cached_property
    def section_carry_forward(self) -> DataFrame:
        return self.kept_blocks.select(*BLOCK, "kind")

    @cached_property
    def block_bounds(self) -> DataFrame:
        return self.kept_blocks.select(*BLOCK, "kind", "lower")

    # -- block words and columns -----------------------------------------

    @cached_property
    def _blocks(self) -> DataFrame:
        """Kept blocks with their columns (column, left, right), from left to right."""
        p = self.profile
        names = F.col("names")
        last = F.size(names) - 1

        def interval(name: Column, i: Column) -> Column:
            x, before, after = name["x0"], F.get(names, i - 1)["x0"], F.get(names, i + 1)["x0"]
            left = F.when(i == 0, F.lit(0.0)).when(i == last, (before + x) / 2).otherwise(x)
            right = F.when(i == last, F.lit(p.far)).when(i == last - 1, (x + after) / 2).otherwise(after)
            return F.struct(name["column"].alias("column"), left.alias("left"), right.alias("right"))

        blocks = self.kept_blocks.withColumn("names", F.array_sort("names"))
        return blocks.select(*BLOCK, "kind", "lower", F.transform(names, interval).alias("columns"))

    def _body_words(self, blocks: DataFrame, dates_only: bool = False) -> DataFrame:
        """Words below a header and above the block's lower bound, with that block.

        Bodies on a page never overlap, since each ends at the next header at the latest, and hold no totals word, since each
        ends at the first one. The join is on the page alone, so that all joins and groups of words share one partitioning.
        A page has few blocks, so these are hashed and the words need no sorting.
        """
        words = self._words.select(*PAGE, "word_seq", "text", "x0", "top")
        words = words.filter(is_date(F.col("text"))) if dates_only else words.repartition(*PAGE)
        top = F.col("top")
        return words.join(blocks.hint("shuffle_hash"), PAGE).filter((top > F.col("header_top") + F.lit(self.profile.header_gap)) & (top < F.col("lower")))

    @cached_property
    def block_body(self) -> DataFrame:
        return self._body_words(self.kept_blocks).select(*BLOCK, "word_seq", "text", "x0", "top")

    @cached_property
    def column_intervals(self) -> DataFrame:
        return self._blocks.select(*BLOCK, F.inline("columns"))

    def _placed_words(self, names: Sequence[str] | None = None, dates_only: bool = False) -> DataFrame:
        """Body words with the column whose left <= x0 < right; columns of a block don't overlap. ``names`` limits the columns."""
        columns = self._blocks.select(*BLOCK, "kind", "lower", F.inline("columns"))
        if names is not None:
            columns = columns.filter(F.col("column").isin(*names))
        inside = (F.col("left") <= F.col("x0")) & (F.col("x0") < F.col("right"))
        return self._body_words(columns, dates_only).filter(inside).drop("lower", "left", "right")

    @cached_property
    def assign_columns(self) -> DataFrame:
        return self._placed_words().select(*BLOCK, "word_seq", "column")

    # -- rows --------------------------------------------------------------

    @cached_property
    def row_anchors(self) -> DataFrame:
        return self._anchors.select(*BLOCK, "word_seq", "top", "row_seq")

    @cached_property
    def _anchors(self) -> DataFrame:
        """Anchors with their row number in the document (row_seq) and what rows need to know of their neighbours.

        Only date-shaped words get as far as the join with the blocks. Bodies on a page lie below each other, so one order
        serves the page and its blocks. Beyond the page, only the number of anchors on earlier pages is needed.
        Copies of a word are anchors of their own but share one row (row_no); the first stands for it (is_first).
        Of several anchors at one place only the first takes words (takes); above and below are the next places around it.
        """
        anchors = self._placed_words(["date"], dates_only=True).filter(_is_anchor()).select(*BLOCK, "word_seq", "top")
        page = Window.partitionBy(*PAGE).orderBy("header_top", "top", "word_seq")
        down = Window.partitionBy(*BLOCK).orderBy("top", "word_seq")
        up = Window.partitionBy(*BLOCK).orderBy(F.col("top").desc(), F.col("word_seq").desc())
        top = F.col("top")
        anchors = anchors.withColumns({
            "place": F.row_number().over(page), "row_place": F.dense_rank().over(page),
            "above": F.lag("top").over(down), "previous": F.lag("word_seq").over(down),
        }).withColumn("after", F.lag("top").over(up))
        anchors = self._shared(anchors.select(
            *BLOCK, "word_seq", "top", "place", "row_place", "above",
            F.last(F.when(F.col("after") > top, F.col("after")), ignorenulls=True).over(up).alias("below"),
            (F.col("above").isNull() | (F.col("above") < top)).alias("takes"),
            (F.col("above").isNull() | (F.col("above") < top) | (F.col("previous") < F.col("word_seq"))).alias("is_first"),
        ))
        earlier = count_before_page(anchors, "earlier", pages_per_chunk=self.profile.pages_per_chunk)
        return self._shared(anchors.join(earlier, PAGE).withColumns({
            "row_seq": F.col("earlier") + F.col("place"), "row_no": F.col("earlier") + F.col("row_place"),
        }).drop("earlier", "place", "row_place"))

    @cached_property
    def _rows(self) -> DataFrame:
        """One anchor per row (row_top, anchor_seq, row_seq) with the next places of anchors above and below it in its block."""
        return self._anchors.filter("is_first").select(
            *PAGE, F.col("header_top").alias("row_header"), F.col("top").alias("row_top"), "above", "below", "takes",
            F.col("word_seq").alias("anchor_seq"), F.col("row_no").alias("row_seq"))

    def _attached(self, names: Sequence[str] | None = None) -> DataFrame:
        """Placed words, of all columns or of those in ``names``, with their row: the nearest one of their block within the row tolerance (is_nearest).

        On equal distance the upper row comes first, then the one whose anchor has the smaller word_seq. An anchor's
        own word is also paired with its own row. A word is nearest to a row if no neighbour of that row is
        nearer, so each pair is judged by itself and no word is sorted or grouped to find its row.
        """
        def far(place: str) -> Column:
            return F.abs(F.col("top") - F.col(place))

        nearer_than_above = F.col("above").isNull() | (far("row_top") < far("above"))
        nearest = F.col("takes") & nearer_than_above & (F.col("below").isNull() | (far("row_top") <= far("below")))
        # A range instead of an equality keeps the join on the page.
        same_block = F.col("row_header").between(F.col("header_top"), F.col("header_top"))
        near = same_block & (far("row_top") <= F.lit(self.profile.row_tolerance))
        pairs = self._placed_words(names).join(self._rows.hint("shuffle_hash"), PAGE).filter(near & (nearest | (F.col("anchor_seq") == F.col("word_seq"))))
        return pairs.select(*PAGE, "word_seq", "text", "x0", "top", "column", "kind", "row_seq", nearest.alias("is_nearest"))

    @cached_property
    def nearest_anchor(self) -> DataFrame:
        return self._attached().filter("is_nearest").select(*PAGE, "word_seq", "row_seq", "column")

    def _row_words(self, names: Sequence[str]) -> DataFrame:
        """One row per anchor with the words of its cells in the columns ``names``, plus row_seq and kind.

        An anchor whose own word went to another anchor at the same position
        still makes a row, without words. Without the date column, only rows with a word in the others are there.
        """
        word = F.when(F.col("is_nearest"), F.struct("column", "top", "x0", "word_seq", "text"))
        # The row number comes first since it tells groups apart sooner than the names of files do.
        rows = self._attached(names).groupBy("row_seq", *PAGE)
        return rows.agg(F.sort_array(F.collect_list(word)).alias("words"), F.first("kind").alias("kind")).select(
            "source_file", "row_seq", "kind", "words")

    def _cells(self, names: Sequence[str]) -> DataFrame:
        """Cells of the columns ``names``. Words of other columns are dropped before they are matched with rows."""
        out = [F.col("source_file"), F.col("row_seq"), F.col("kind")]
        for c in names:
            ws = _cell_words(F.col("words"), c)
            out.append((F.size(ws) > 0).alias(f"has_{c}"))
            if c == "envelope":
                value = cell_line_path_expr(ws)
            elif c == "category":
                value = cell_phrases_expr(ws)
            else:
                value = cell_text_expr(ws)
            out.append(value.alias(c))
        return self._row_words(names).select(*out)

    @cached_property
    def cell_text(self) -> DataFrame:
        cells = F.array(
            *[
                F.struct(F.lit(c).alias("column"), F.col(f"has_{c}").alias("has"), F.col(c).alias("cell_text"))
                for c in TEXT_CELLS
            ]
        )
        return (
            self._cells(TEXT_CELLS).select("source_file", "row_seq", F.explode(cells).alias("c"))
            .filter("c.has")
            .select("source_file", "row_seq", "c.column", "c.cell_text")
        )

    @cached_property
    def cell_line_path(self) -> DataFrame:
        return self._cells(["envelope"]).filter("has_envelope").select("source_file", "row_seq", "envelope")

    @cached_property
    def cell_phrases(self) -> DataFrame:
        return self._cells(["category"]).filter("has_category").select("source_file", "row_seq", "category")

    @cached_property
    def extract_transactions(self) -> DataFrame:
        c = self._cells(self.profile.columns)
        return c.select(
            "source_file",
            "row_seq",
            "kind",
            parse_dates(F.col("date")).alias("date"),
            "payee",
            "category",
            "description",
            "envelope",
            parse_amounts(F.col("amount")).alias("amount"),
        )

    @cached_property
    def dates_and_amounts(self) -> DataFrame:
        """The rows of :attr:`extract_transactions` with only their date and amount, read from the words of these two columns."""
        return self._cells(["date", "amount"]).select(
            "source_file", "row_seq", parse_dates(F.col("date")).alias("date"), parse_amounts(F.col("amount")).alias("amount"))

    # -- diagnostics -------------------------------------------------------

    @cached_property
    def _amounts(self) -> DataFrame:
        """The amount of every extracted row, rebuilt from only those words that can be part of one or start a row."""
        layout = StatementLayout(self._words.filter(_in_amount()), self.profile, self._materialize)
        layout.headers, layout._anchors = self.headers, self._anchors
        return layout.dates_and_amounts.select("source_file", "row_seq", "amount")

    @cached_property
    def printed_totals_check(self) -> DataFrame:
        """Each printed total with the sum of the rows extracted above it.

        A row belongs to the next totals line of its document, on its own page
        below it or on a later one. Totals lines are numbered through the document; the last one at or before a row is carried to it,
        and the row counts towards the one after. Rows with no totals line after
        them form one row per document without page, line_top and printed.
        """
        is_total = F.col("norm") == F.lit(self.profile.totals_token)
        words = F.array_sort(F.collect_list(F.struct("x0", "word_seq", "text")))
        totals = self.words.filter(is_total | _in_amount()).groupBy(*PAGE, "line_top").agg(
            F.min(F.when(is_total, F.col("top"))).alias("top"), F.array_join(words["text"], " ").alias("line")
        ).filter(F.col("top").isNotNull())
        totals = totals.select(*PAGE, "line_top", "top", parse_amounts("line").alias("printed"))
        chunks = self.profile.pages_per_chunk
        totals = self._shared(rank_through_document(totals, ["page", "top"], "total_no", pages_per_chunk=chunks))
        places = self._anchors.select(*PAGE, "top", "row_seq")
        rows = self._shared(self._amounts.join(places, ["source_file", "row_seq"]))
        marks = totals.select(*PAGE, "top", F.lit(0).alias("is_row"), "total_no", F.lit(None).cast("decimal(12,2)").alias("amount"))
        events = marks.unionByName(rows.select(*PAGE, "top", F.lit(1).alias("is_row"), F.lit(None).cast("bigint").alias("total_no"), "amount"))
        passed = carry_last_through_document(events, "total_no", ["page", "top", "is_row"], "passed", pages_per_chunk=chunks)
        sums = passed.filter("is_row = 1").groupBy("source_file", (F.coalesce("passed", F.lit(0)) + 1).alias("total_no")).agg(
            F.sum("amount").alias("extracted"), F.count(F.lit(1)).alias("rows"))
        both = totals.join(sums, ["source_file", "total_no"], "full_outer")
        extracted = F.coalesce("extracted", F.lit(0)).cast("decimal(22,2)")
        return both.select(
            *PAGE, "line_top", "printed", extracted.alias("extracted"), F.coalesce("rows", F.lit(0)).alias("rows"),
            F.coalesce(F.col("printed") == extracted, F.lit(False)).alias("matches"))

    @cached_property
    def page_coverage(self) -> DataFrame:
        """Per statement: pages, pages with a header, date-shaped words and
        the rows they became (source_file, pages, pages_with_header,
        date_words, rows, row_share).

        A falling ``row_share`` across uploads flags a layout the profile no
        longer reads. Per-page counts come from the page-partitioned words and
        anchors; only one row per page reaches the per-statement aggregate.
        """
        pages = self.words.groupBy(*PAGE).agg(
            F.count_if(is_date(F.col("text"))).alias("date_words")
        )
        headed = self.lines.filter("is_header").select(*PAGE).distinct().withColumn("has_header", F.lit(1))
        anchored = self._anchors.groupBy(*PAGE).agg(F.count(F.lit(1)).alias("rows"))
        per_page = pages.join(headed, PAGE, "left").join(anchored, PAGE, "left")
        return per_page.groupBy("source_file").agg(
            F.count(F.lit(1)).alias("pages"),
            F.coalesce(F.sum("has_header"), F.lit(0)).cast("bigint").alias("pages_with_header"),
            F.sum("date_words").cast("bigint").alias("date_words"),
            F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows"),
        ).withColumn(
            "row_share",
            F.when(F.col("date_words") > 0, F.col("rows") / F.col("date_words")),
        )

    @cached_property
    def unextracted_date_words(self) -> DataFrame:
        """Date-shaped words that anchor no transaction, with the reason.

        Reasons: ``page_without_header``; ``skipped_section`` or
        ``no_section_kind`` for words inside a block whose section is not
        kept; ``outside_blocks`` for words above a page's first header or
        after a block ended early, for example at a data row holding a title
        word; ``not_date_column`` for words of a kept block outside its date
        column.
        """
        p = self.profile
        dated = self.words.filter(is_date(F.col("text"))).select(*PAGE, "word_seq", "text", "top")
        anchors = self._anchors.select(*PAGE, "word_seq")
        lost = dated.join(anchors, [*PAGE, "word_seq"], "left_anti")
        pages = self.lines.filter("is_header").select(*PAGE).distinct().withColumn("has_header", F.lit(True))
        blocks = self.headers.select(
            *PAGE, F.col("header_top").alias("b_top"), F.col("lower").alias("b_lower"),
            F.col("kind").alias("b_kind"),
        )
        in_block = (F.col("top") > F.col("b_top") + F.lit(p.header_gap)) & (F.col("top") < F.col("b_lower"))
        located = lost.join(blocks, PAGE, "left").filter(in_block | F.col("b_top").isNull())
        located = located.groupBy(*PAGE, "word_seq", "text", "top").agg(F.max("b_kind").alias("b_kind"),
                                                                         F.max(in_block).alias("in_block"))
        located = lost.join(located.select(*PAGE, "word_seq", "b_kind", "in_block"), [*PAGE, "word_seq"], "left")
        located = located.join(pages, PAGE, "left")
        keep = F.col("b_kind").isin(*[F.lit(k) for k in p.keep_kinds])
        reason = (
            F.when(F.col("has_header").isNull(), F.lit("page_without_header"))
            .when(~F.coalesce(F.col("in_block"), F.lit(False)), F.lit("outside_blocks"))
            .when(F.col("b_kind").isNull(), F.lit("no_section_kind"))
            .when(~keep, F.lit("skipped_section"))
            .otherwise(F.lit("not_date_column"))
        )
        return located.select(*PAGE, "word_seq", "text", "top", reason.alias("reason"))
