"""Personal data: spans with a checked format, and further ones that boosted trees select.

Addresses, card and phone numbers whose format can be checked are always taken.
Looser patterns propose more spans, which may overlap. Their format and context
fall into a few classes, so all candidates of a corpus add up to a small table of
class combinations. Trees are boosted on that table, with checked formats, check
digits and telling names before a value as labels, and become a column expression.
Of each kind, scores count from where they are right often enough on held-out
documents. Proposals that such a format or name vouches for need no score.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.text import document_key, let

#: Kind to pattern, in the order in which results list them. Nothing follows the possessive groups, so they match as greedy ones do.
CHECKED = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
PROPOSED = {
    "address": r"(?<![\p{L}\p{M}\p{N}._%+&-])(?=[\p{L}\p{N}_])[\p{L}\p{M}\p{N}._%+&'-]++@[\p{L}\p{M}\p{N}-]++(?:\.[\p{L}\p{M}\p{N}-]++)*+",
    "number": r"[0-9](?:[ .()/-]{0,2}[0-9]){6,}+",
    "secret": r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*+[0-9])(?=[0-9_+/-]*+[A-Za-z])[A-Za-z0-9_+/-]{16,}+",
    "national": r"(?<![0-9.-])(?:(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}|(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4})(?![0-9]|[.-][0-9])",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4})(?: (?=[A-Z]{0,3}[0-9])[A-Z0-9]{4}){1,6}(?: (?=[A-Z]{0,2}[0-9])[A-Z0-9]{1,3})?)(?![A-Za-z0-9])",
}
#: A character without which a pattern cannot match.
NEEDS = {"email": "@", "phone": "+", "address": "@", "ip": "."}
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
SECRET_NAME = r"(?i)(?:token|secret|passw(?:or)?d|api.?key|credential)\W*$"

NUMBER_NAME = (r"(?i)(?:(?<![a-z])(?:tel|fax|mobile|ssn|iban|passport)|phone|social security|security number|account (?:no|nr|number))"
               r"(?:\W+(?:no|nr|number|is))*\W*$")
#: An address in a script that puts spaces between words; in others it may run into the words around it.
WHOLE_ADDRESS = r"^[^\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]+@[^@]+\.[^@]+$"

TREES, RATE, PRECISION = 20, 0.5, 0.95


def _matches(text: Column, kind: str, pattern: str) -> Column:
    """Each match with its place in code points and up to 24 characters before it."""
    def place(found: Column, gaps: Column) -> Column:
        empty = F.array().cast("array<struct<kind:string,start:int,end:int,value:string,before:string>>")

        def add(state: Column, pair: Column) -> Column:
            start = state["at"] + F.length(pair["gap"])
            end = start + F.length(pair["value"])
            span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"),
                            pair["value"].alias("value"), F.right(pair["gap"], F.lit(24)).alias("before"))
            return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

        pairs = F.zip_with(found, F.slice(gaps, F.lit(1), F.size(found)),
                           lambda value, gap: F.struct(value.alias("value"), gap.alias("gap")))
        return F.when(F.size(found) == 0, empty).otherwise(
            F.aggregate(pairs, F.struct(F.lit(0).alias("at"), empty.alias("spans")), add, lambda state: state["spans"]))

    some = F.when(F.contains(text, F.lit(NEEDS[kind])), text).otherwise("") if kind in NEEDS else text
    return let(some, lambda t: let(F.regexp_extract_all(t, F.lit(pattern), F.lit(0)), lambda found: F.when(
        F.size(found) == 0, place(F.array().cast("array<string>"), F.array().cast("array<string>"))).otherwise(
        place(found, F.split(t, pattern)))))


def _luhn(digits: Column) -> Column:
    """Whether the last digit is the check digit of the others."""
    def weigh(digit: Column, i: Column) -> Column:
        twice = digit.cast("int") * (F.pmod(i, F.lit(2)) + 1)
        return F.when(twice > 9, twice - 9).otherwise(twice)

    single = F.transform(F.sequence(F.lit(1), F.length(digits)), lambda i: F.substr(F.reverse(digits), i, F.lit(1)))
    return F.aggregate(F.transform(single, weigh), F.lit(0), lambda total, x: total + x) % 10 == 0


def _iban_holds(value: Column) -> Column:
    """Whether the check digits of an account number fit the rest of it."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    signs = F.array_remove(F.split(F.concat(F.substr(plain, F.lit(5)), F.left(plain, F.lit(4))), ""), "")
    return F.aggregate(F.transform(signs, lambda c: F.conv(c, 36, 10).cast("int")), F.lit(0),
                       lambda total, x: (total * F.when(x > 9, 100).otherwise(10) + x) % 97) == 1


def _sure(span: Column) -> Column:
    """Whether a proposal's own format, or a telling word before it, says that it is personal."""
    kind, value, before = span["kind"], span["value"], span["before"]
    return (F.when(kind == "address", value.rlike(WHOLE_ADDRESS)).when(kind == "secret", before.rlike(SECRET_NAME))
            .when(kind == "number", before.rlike(NUMBER_NAME)).when(kind == "iban", _iban_holds(value)).otherwise(kind == "national"))


def _checks(kind: str) -> Callable[[Column], Column]:
    """What a match of this kind must fulfil."""
    def check(span: Column) -> Column:
        digits = F.regexp_replace(span["value"], "[^0-9]", "")
        if kind == "ip":
            return span["value"].rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")
        if kind == "card":
            return F.when(F.length(digits).between(16, 19), _luhn(digits)).otherwise(False)
        if kind == "phone":
            return F.length(digits).between(8, 15)
        return F.lit(True)

    return check


def _within(a: Column, b: Column) -> Column:
    return (b["start"] <= a["start"]) & (a["end"] <= b["end"])


def _classes(span: Column) -> Column:
    """Format and context of a candidate, each a small integer: some thousand combinations at most."""
    value, before = span["value"], span["before"]
    digits, letters = (F.length(F.regexp_replace(value, f"[^{some}]", "")) for some in ("0-9", "A-Za-z"))
    flags = [value.rlike("[A-Za-z][.][A-Za-z]"), before.rlike("[\"']$"), before.rlike("[=:]\\s*[\"']?$"),
             before.rlike("[+(]$") | value.rlike("^[+(]")]
    return F.array(
        F.array_position(F.array(*[F.lit(k) for k in PROPOSED]), span["kind"]).cast("int"),
        F.least(F.floor(digits / 4), F.lit(7)).cast("int"), F.least(F.floor(letters / 4), F.lit(7)).cast("int"),
        F.least(F.length(value) - digits - letters, F.lit(4)).cast("int"), *[flag.cast("int") for flag in flags])


def span_candidates(documents: DataFrame) -> DataFrame:
    """Checked spans of each document, and proposed ones with their classes and whether they look right.

    A proposal looks right if it lies in a checked span or is sure by itself: a whole address, also with letters
    beyond A-Z, a national phone or social security number, an account number with the right check digits, or a
    number or secret after a word that tells what it is.
    Returns one row per row of documents: doc_id, text_key, base and proposed.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    spans = documents.select(
        *document_key(),
        F.concat(*[F.filter(_matches(text, k, p), _checks(k)) for k, p in CHECKED.items()]).alias("base"),
        F.concat(*[_matches(text, k, p) for k, p in PROPOSED.items()]).alias("proposed"))

    def told(c: Column) -> Column:
        return let(_sure(c), lambda sure: F.struct(
            *_place(c), sure.alias("sure"), (sure | F.exists("base", lambda b: _within(c, b))).alias("valid"), _classes(c).alias("classes")))

    return spans.select("doc_id", "text_key", F.transform("base", lambda b: F.struct(*_place(b))).alias("base"),
                        F.transform("proposed", told).alias("proposed"))


def _place(span: Column) -> list[Column]:
    return [span[name].alias(name) for name in ("kind", "start", "end")]


def _gain(rows: list[tuple], split: tuple[int, int] | None = None) -> float:
    """How much a split of the rows (classes, residual, weight) lowers the squared error."""
    sides = {False: [0.0, 0.0], True: [0.0, 0.0]}
    for classes, residual, weight in rows:
        side = sides[split is not None and classes[split[0]] > split[1]]
        side[0] += residual
        side[1] += weight
    return sum(r * r / (w + 1.0) for r, w in sides.values())


def _leaf(rows: list[tuple]) -> float:
    return RATE * sum(r[1] for r in rows) / (sum(r[2] for r in rows) + 1.0)


def train_trees(table: list[tuple]) -> tuple[float, list[tuple]]:
    """Boost trees of two levels on rows of (classes, valid candidates, all candidates).

    Returns the prior score and for each tree (split, low side, high side), where
    a side is (split, low score, high score) and a split (class number, highest low value).
    """
    splits = sorted({(i, c) for classes, _, _ in table for i, c in enumerate(classes)})
    valid, total = sum(r[1] for r in table), sum(r[2] for r in table)
    prior = math.log((valid + 1) / (total - valid + 1))
    scores, trees = [prior] * len(table), []
    for _ in range(TREES if table else 0):
        rates = [1 / (1 + math.exp(-s)) for s in scores]
        rows = [(c, v - n * p, n * p * (1 - p)) for (c, v, n), p in zip(table, rates, strict=True)]
        root, sides = max(splits, key=lambda s: _gain(rows, s)), []
        for high in (False, True):
            part = [r for r in rows if (r[0][root[0]] > root[1]) == high]
            split = max(splits, key=lambda s: _gain(part, s))
            sides.append((split, *[_leaf([r for r in part if (r[0][split[0]] > split[1]) == up]) for up in (False, True)]))
        trees.append((root, *sides))
        scores = [s + _tree(trees[-1], classes) for s, (classes, _, _) in zip(scores, table, strict=True)]
    return prior, trees


def _tree(tree: tuple, classes: tuple[int, ...]) -> float:
    side = tree[1 + (classes[tree[0][0]] > tree[0][1])]
    return side[1 + (classes[side[0][0]] > side[0][1])]


def thresholds(model: tuple[float, list[tuple]], table: list[tuple], precision: float) -> dict[int, float]:
    """For each kind the lowest score from which up enough candidates are valid; kinds that never get there are left out."""
    found: dict[int, float] = {}
    sums: dict[int, list[int]] = {}
    scored = sorted(((model[0] + sum(_tree(t, c) for t in model[1]), c[0], v, n) for c, v, n in table), reverse=True)
    for score, group in groupby(scored, key=lambda r: r[0]):
        rows = list(group)
        for _, kind, v, n in rows:
            total = sums.setdefault(kind, [0, 0])
            total[0], total[1] = total[0] + v, total[1] + n
        for kind in {r[1] for r in rows}:
            if sums[kind][0] >= precision * sums[kind][1]:
                found[kind] = score - 1e-9  # Spark may add the trees up in another order
    return found


def tree_score(model: tuple[float, list[tuple]], classes: Column) -> Column:
    """The trees as an expression over the array of classes."""
    def branch(split: tuple[int, int], low: Column, high: Column) -> Column:
        return F.when(F.get(classes, F.lit(split[0])) > split[1], high).otherwise(low)

    def grown(tree: tuple) -> Column:
        return branch(tree[0], *[branch(split, F.lit(low), F.lit(high)) for split, low, high in tree[1:]])

    return reduce(lambda total, tree: total + grown(tree), model[1], F.lit(model[0]))


def find_personal_data(documents: DataFrame, precision: float = PRECISION) -> DataFrame:
    """Spans of personal data in each document.

    documents needs doc_id and text; other columns are ignored. Returns one row
    per row of documents: doc_id, text_key, base (checked spans by kind and start)
    and added (selected proposals that lie neither in a checked span nor in another
    proposal; they may reach beyond a checked span), both with kind, start and end in
    code points, end exclusive. Null and empty texts have none.
    """
    found = span_candidates(documents).checkpoint()
    counts = (found.select((F.pmod("text_key", F.lit(2)) == 0).alias("held_out"), F.explode("proposed").alias("c"))
              .groupBy("held_out", "c.classes").agg(F.count_if("c.valid").alias("valid"), F.count("*").alias("n")).collect())
    parts = {half: [(tuple(r.classes), r.valid, r.n) for r in counts if r.held_out == half] for half in (False, True)}
    model = train_trees(parts[False])
    limits = thresholds(model, parts[True], precision)

    def kind(c: Column) -> Column:
        return F.get(c["classes"], F.lit(0))

    limit = reduce(lambda rest, kv: (lambda c: F.when(kind(c) == kv[0], F.lit(kv[1])).otherwise(rest(c))),
                   limits.items(), lambda c: F.lit(math.inf))

    def free(c: Column) -> Column:
        return ~F.exists("base", lambda b: _within(c, b)) & (c["sure"] | (tree_score(model, c["classes"]) >= limit(c)))

    def inside(c: Column, other: Column) -> Column:
        return _within(c, other) & ((c["end"] - c["start"] < other["end"] - other["start"]) | (kind(c) < kind(other)))

    added = let(F.filter("proposed", free), lambda all_free: F.transform(
        F.filter(all_free, lambda c: ~F.exists(all_free, lambda other: inside(c, other))), lambda c: F.struct(*_place(c))))
    return found.select("doc_id", "text_key", "base", added.alias("added"))


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; of overlapping spans the first names them all."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def step(state: Column, s: Column) -> Column:
        new = s["start"] >= state["at"]
        piece = F.substr(text, state["at"] + 1, F.greatest(s["start"] - state["at"], F.lit(0)))
        marked = F.concat(state["out"], piece, F.lit("["), F.upper(s["kind"]), F.lit("]"))
        return F.struct(F.when(new, marked).otherwise(state["out"]).alias("out"), F.greatest(state["at"], s["end"]).alias("at"))

    begin = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    whole = F.aggregate(ordered, begin, step, lambda state: F.concat(state["out"], F.substr(text, state["at"] + 1)))
    return F.when(F.size(spans) > 0, whole).otherwise(text)
