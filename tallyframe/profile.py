"""Layout profile: the tokens and tolerances used to read statement pages.

The defaults describe the exported monthly report: a header line naming the
columns, section titles above the tables, a totals line closing each table and
wrapped cell lines about ten points below their row.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class LayoutProfile:
    # Header word (matching form) to column name; the truncated
    # "контраге" also names the payee column.
    header_aliases: dict = field(
        default_factory=lambda: {
            "дата": "date",
            "контрагент": "payee",
            "контраге": "payee",
            "категория": "category",
            "описание": "description",
            "наличность": "envelope",
            "сумма": "amount",
        }
    )
    # A header line holds both of these matching forms.
    header_date_token: str = "дата"
    header_amount_token: str = "сумма"
    # Section title tokens, tested in this priority order.
    expense_token: str = "расход"
    income_token: str = "доход"
    skip_tokens: tuple = ("перевод", "переводы")
    skip_token_pair: tuple = ("продажа", "актива")
    # Kind of a section titled with one of skip_tokens.
    transfer_kind: str = "skip"
    # Whether a line with a date can be a title. If not, a transaction whose
    # text holds a title word does not end its table.
    dated_titles: bool = True
    # The word that starts a totals line.
    totals_token: str = "итого"
    # Body words start strictly more than this many points below the header.
    header_gap: float = 6.0
    # A word joins the nearest row anchor at most this many points away.
    row_tolerance: float = 20.0
    # Lower bound of a block with nothing below it, and right edge of the
    # last column.
    far: float = 1e9
    # Section kinds whose rows are kept.
    keep_kinds: tuple = ("expense", "income")
    # Pages per chunk in the two-level document scans.
    pages_per_chunk: int = 256

    @property
    def columns(self) -> list[str]:
        seen: list[str] = []
        for name in self.header_aliases.values():
            if name not in seen:
                seen.append(name)
        return seen


DEFAULT_PROFILE = LayoutProfile()

#: Reads the transfers between envelopes, which the default profile skips. Their
#: category often holds the title word itself, so a line with a date is no title.
TRANSFERS = LayoutProfile(transfer_kind="transfer", dated_titles=False, keep_kinds=("transfer",))
