"""Invoice lines from a user's own table: both kinds of source, the mapping, and values that do not read as their type."""

import os
import uuid
from datetime import datetime
from decimal import Decimal

import pytest

from rfmlens.sources.own_table import InvoiceSource, invoice_lines_from

COLUMNS = {"invoice_no": "Invoice No.", "customer_id": "Customer", "country": "Land", "invoice_ts": "When", "quantity": "Units", "unit_price": "Price"}
# Made-up rows as text, in an order of their own and with a further column.
ROWS = [
    ("x", " DE ", "2.55", "536365", "2010-12-01 08:26:00", "17850.0", "-6"),
    ("y", "", "-11062.060000", "C1 ", "2010-12-01", "17850", "+7.00"),
    (None, None, None, None, None, None, None),
]
SCHEMA = "Note string, Land string, Price string, `Invoice No.` string, When string, Customer string, Units string"
WANT = [
    ("536365", 17850, " DE ", datetime(2010, 12, 1, 8, 26), -6, Decimal("2.5500")),
    ("C1 ", 17850, "", datetime(2010, 12, 1), 7, Decimal("-11062.0600")),
    (None,) * 6,
]


def test_a_named_table_and_files_read_alike(spark, scratch):
    table, name, path = spark.createDataFrame(ROWS, SCHEMA), f"own_{uuid.uuid4().hex}", os.path.join(scratch, uuid.uuid4().hex)
    table.createOrReplaceTempView(name)
    table.write.options(header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)
    for source in (InvoiceSource(table=name), InvoiceSource(format="csv", path=path)):
        found = invoice_lines_from(source.read(spark), COLUMNS)
        assert sorted(map(tuple, found.collect()), key=str) == sorted(WANT, key=str)
        assert [t for _, t in found.dtypes] == ["string", "bigint", "string", "timestamp_ntz", "bigint", "decimal(18,4)"]


def test_typed_columns_are_read_exactly(spark):
    table = spark.sql("SELECT 5 AS i, 7 AS c, 'x' AS l, timestamp_ntz'2011-01-02 03:04:05' AS t, 2.0D AS q, 2.55D AS p")
    found = invoice_lines_from(table, dict(zip(COLUMNS, "iclt")) | {"quantity": "q", "unit_price": "p"})
    assert tuple(found.first()) == ("5", 7, "x", datetime(2011, 1, 2, 3, 4, 5), 2, Decimal("2.5500"))


@pytest.mark.parametrize("column, value", [
    ("Price", "1,50"), ("Price", "2.55555"), ("Price", "999999999999999"), ("Price", ""), ("Units", "1.5"), ("Units", "six"), ("Units", "9223372036854775808"),
    ("When", "12/1/2010 8:26"), ("When", "2010-02-30"), ("When", "2010-12-01 08:26:00+02:00"), ("Customer", "17850a"),
])
def test_an_unreadable_value_fails_the_run(spark, column, value):
    table = spark.createDataFrame(ROWS, SCHEMA)
    row = dict(zip(table.columns, ROWS[0])) | {column: value}
    with pytest.raises(ValueError, match=f"1 values of {column}"):
        invoice_lines_from(table.union(spark.createDataFrame([tuple(row.values())], SCHEMA)), COLUMNS)


def test_the_mapping_is_checked_first(spark):
    table = spark.createDataFrame(ROWS, SCHEMA)
    with pytest.raises(ValueError, match="not mapped: country"):
        invoice_lines_from(table, {k: v for k, v in COLUMNS.items() if k != "country"})
    with pytest.raises(ValueError, match="not in the source: Region"):
        invoice_lines_from(table, COLUMNS | {"country": "Region"})
    with pytest.raises(ValueError, match="either a table name"):
        InvoiceSource(table="t", path="p").read(spark)
