"""Transfers between envelopes: money that moves without being earned or spent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.operators.load import batch_status, conform_raw, rows_written
from tallyframe.plans.jobs import listed_files, refused_by, statement_rows
from tallyframe.profile import TRANSFERS, LayoutProfile
from tallyframe.schemas import RAW_KEY
from tallyframe.sources.warehouse import Warehouse

TABLE = ("raw", "transfer")


def ingest_transfers(listing: DataFrame, words: DataFrame, warehouse: Warehouse, profile: LayoutProfile = TRANSFERS) -> DataFrame:
    """Write the transfers of all listed statements to raw.transfer and return it.

    A statement with a transfer that has no valid date or amount brings none; it is
    added to the refused files in the same switch. Of transfers with one raw key, the last
    in upload order and then in document order stays. The table is replaced as a whole, so a repeated run changes nothing.
    """
    rows = conform_raw(statement_rows(listing, words, profile)).checkpoint(eager=True)
    files = listed_files(listing)
    status = batch_status(rows, files, ("transfer",)).checkpoint(eager=True)
    report = rows_written(rows, status).join(status.drop("status"), ["source_file", "table_name"])
    loaded = status.filter("status = 'loaded'").select("source_file")
    good = rows.join(loaded, "source_file", "left_semi").join(files, "source_file")
    latest = F.max_by(F.struct("payee", "description", "source_file"), F.struct("load_order", "row_seq")).alias("last")
    transfers = good.groupBy(*RAW_KEY).agg(latest).select(
        "txn_date", "last.payee", "category", "last.description", "envelope", "amount", "last.source_file")
    warehouse.publish({TABLE: transfers} | refused_by(report))
    return warehouse.table(*TABLE)
