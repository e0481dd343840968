"""Parse and validate the raw text export of invoice lines.

Every field arrives as text. A row is accepted when each checked field
parses exactly (after trimming surrounding white space); otherwise it is
quarantined with the first failing field. All checks are column expressions
(regular expressions, ``try_*`` casts), so validation is a single narrow
projection with no Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import empty_to_null, trim_ws
from .tables import FEED_TEXT_COLUMNS, INVOICE_LINE_COLUMNS

# Exported formats, as the export writes them. Unlike $, \z allows no line break at the end.
QUANTITY_PATTERN = r"^-?[0-9]+\z"
DATE_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})\z"
PRICE_PATTERN = r"^-?[0-9]{1,14}(\.[0-9]{1,4})?\z"
CUSTOMER_PATTERN = r"^[0-9]+(\.0)?\z"

# Fields checked, in the order that names a row's rejection reason.
CHECK_ORDER = ["invoice_no", "quantity", "invoice_date", "unit_price", "customer_id"]


def _t(name: str) -> Column:
    return F.coalesce(trim_ws(F.col(name)), F.lit(""))


def parsed_quantity() -> Column:
    q = _t("quantity")
    return F.when(q.rlike(QUANTITY_PATTERN), q.try_cast("bigint"))


def parsed_invoice_ts() -> Column:
    d = _t("invoice_date")

    def part(i: int) -> Column:
        return F.regexp_extract(d, DATE_PATTERN, i).try_cast("int")

    ts = F.try_make_timestamp_ntz(part(3), part(1), part(2), part(4), part(5), F.lit(0))
    return F.when(d.rlike(DATE_PATTERN), ts)


def parsed_unit_price() -> Column:
    p = _t("unit_price")
    return F.when(p.rlike(PRICE_PATTERN), p.try_cast("decimal(18,4)"))


def parsed_customer_id() -> Column:
    c = _t("customer_id")
    return F.when(c.rlike(CUSTOMER_PATTERN), F.regexp_replace(c, r"\.0\z", "").try_cast("bigint"))


def checks() -> dict[str, Column]:
    """Per checked field, a boolean column: does the field pass."""
    customer_text = _t("customer_id")
    return {
        "invoice_no": _t("invoice_no") != F.lit(""),
        "quantity": parsed_quantity().isNotNull(),
        "invoice_date": parsed_invoice_ts().isNotNull(),
        "unit_price": parsed_unit_price().isNotNull(),
        "customer_id": (customer_text == F.lit("")) | parsed_customer_id().isNotNull(),
    }


def with_validation(feed: DataFrame) -> DataFrame:
    """Add ``reason``: the first failing field in check order, NULL when the row is accepted."""
    ok = checks()
    reason = F.lit(None).cast("string")
    for name in reversed(CHECK_ORDER):
        reason = F.when(~ok[name], F.lit(name)).otherwise(reason)
    return feed.withColumn("reason", reason)


def typed_rows(validated: DataFrame) -> DataFrame:
    """Accepted rows with the invoice line schema, plus row_id and batch_id."""
    return validated.where(F.col("reason").isNull()).select(
        "row_id",
        "batch_id",
        _t("invoice_no").alias("invoice_no"),
        empty_to_null(F.col("stock_code")).alias("stock_code"),
        empty_to_null(F.col("description")).alias("description"),
        parsed_quantity().alias("quantity"),
        parsed_invoice_ts().alias("invoice_ts"),
        parsed_unit_price().alias("unit_price"),
        parsed_customer_id().alias("customer_id"),
        empty_to_null(F.col("country")).alias("country"),
    )


def rejected_rows(validated: DataFrame) -> DataFrame:
    """Quarantined rows: reason and the eight text fields joined by tabs, as given."""
    raw = F.concat_ws("\t", *[F.coalesce(F.col(c), F.lit("")) for c in FEED_TEXT_COLUMNS])
    return validated.where(F.col("reason").isNotNull()).select("row_id", "batch_id", "reason", raw.alias("raw_line"))


def as_invoice_lines(typed: DataFrame) -> DataFrame:
    return typed.select(*INVOICE_LINE_COLUMNS)
