"""Raw CSV export lines (Latin-1) to typed invoice lines, with every bad line quarantined.

The extract arrives as one row per physical line (``file_name``, ``line_no``,
``raw`` bytes). Parsing is a single projection of Spark SQL expressions:
decode, drop one trailing carriage return, split into fields with a regular
expression that understands double-quoted fields, validate each field and
build the typed values. Each line ends up in exactly one of three outcomes:
``valid`` (typed), ``rejected`` (with the first failed rule) or ``skipped``
(blank lines and repeated headers). No types are inferred.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.sources.tables import INVOICE_LINE_SCHEMA

HEADER = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"

# One field followed by its comma: a double-quoted field (doubled quotes inside)
# or a run of characters with no comma or quote. Possessive repeats keep long fields off the stack.
FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^,"]*),'

DATE_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})$"
QUANTITY_PATTERN = r"^[+-]?[0-9]+$"
PRICE_PATTERN = r"^[+-]?[0-9]+(\.[0-9]{1,3})?$"
CUSTOMER_PATTERN = r"^[+-]?[0-9]+(\.0*)?$"

TYPED_COLUMNS = ["file_name", "line_no"] + [f.name for f in INVOICE_LINE_SCHEMA.fields]
REJECT_COLUMNS = ["file_name", "line_no", "line", "reason"]


def decoded_line(raw: Column, encoding: str = "ISO-8859-1") -> Column:
    """The line's text with one trailing carriage return removed."""
    return F.regexp_replace(F.decode(raw, encoding), "\r\\z", "")


def _unquote_field(field: Column) -> Column:
    """A field's text: quotes around a quoted field removed, doubled quotes made single."""
    inner = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(field.startswith('"'), F.regexp_replace(inner, '""', '"')).otherwise(field)


def parse_extract(extract: DataFrame, encoding: str = "ISO-8859-1") -> DataFrame:
    """Every extract line with its ``outcome``, reject ``reason`` and typed fields.

    Columns: file_name, line_no, line, outcome ('valid', 'rejected', 'skipped'),
    reason (NULL unless rejected) and the eight typed invoice-line columns
    (NULL unless valid).
    """
    base = extract.select("file_name", "line_no", decoded_line(F.col("raw"), encoding).alias("line"))
    raw_fields = F.regexp_extract_all(F.concat(F.col("line"), F.lit(",")), F.lit(FIELD_PATTERN), 1)
    split = base.select(
        "*",
        raw_fields.alias("_raw_fields"),
    ).select(
        "*",
        (F.array_join("_raw_fields", ",") == F.col("line")).alias("_tiles"),
        F.size("_raw_fields").alias("_n_fields"),
        F.transform("_raw_fields", _unquote_field).alias("_fields"),
    )
    f = [F.try_element_at(F.col("_fields"), F.lit(i + 1)) for i in range(8)]
    inv, stock, desc, qty, date, price, cid, country = f
    date_part = [F.regexp_extract(date, DATE_PATTERN, i).try_cast("int") for i in range(1, 6)]
    month, day, year, hour, minute = date_part
    ts = F.try_make_timestamp_ntz(year, month, day, hour, minute, F.lit(0))
    qty_value = F.col("quantity_text").try_cast("bigint")
    price_value = F.col("price_text").try_cast("decimal(12,3)")
    cid_value = F.col("customer_text").try_cast("decimal(38,6)").try_cast("bigint")

    staged = split.select(
        "file_name", "line_no", "line", "_tiles", "_n_fields",
        inv.alias("invoice_no"), stock.alias("stock_code"),
        F.when(desc != "", desc).alias("description"),
        qty.alias("quantity_text"), date.alias("date_text"), ts.alias("_ts"),
        price.alias("price_text"), cid.alias("customer_text"), country.alias("country"),
    )
    blank = F.trim(F.col("line")) == ""
    header = F.col("line") == HEADER
    required = [F.col(c) for c in ("invoice_no", "stock_code", "quantity_text", "date_text", "price_text", "country")]
    reason = (
        F.when(~F.col("_tiles"), "malformed quoting")
        .when(F.col("_n_fields") != 8, F.concat(F.lit("expected 8 fields, found "), F.col("_n_fields").cast("string")))
        .when(reduce(lambda a, b: a | b, [c == "" for c in required]), "missing required field")
        .when(~F.col("quantity_text").rlike(QUANTITY_PATTERN) | qty_value.isNull(), "invalid quantity")
        .when(~F.col("date_text").rlike(DATE_PATTERN) | F.col("_ts").isNull(), "invalid invoice date")
        .when(~F.col("price_text").rlike(PRICE_PATTERN) | price_value.isNull(), "invalid unit price")
        .when((F.col("customer_text") != "")
              & (~F.col("customer_text").rlike(CUSTOMER_PATTERN) | cid_value.isNull()), "invalid customer id")
    )
    outcome = F.when(blank | header, "skipped").when(reason.isNotNull(), "rejected").otherwise("valid")
    valid = outcome == "valid"
    return staged.select(
        "file_name", "line_no", "line",
        outcome.alias("outcome"),
        F.when(outcome == "rejected", reason).alias("reason"),
        F.when(valid, F.col("invoice_no")).alias("invoice_no"),
        F.when(valid, F.col("stock_code")).alias("stock_code"),
        F.when(valid, F.col("description")).alias("description"),
        F.when(valid, qty_value).alias("quantity"),
        F.when(valid, F.col("_ts")).alias("invoice_date"),
        F.when(valid, price_value).alias("unit_price"),
        F.when(valid & (F.col("customer_text") != ""), cid_value).alias("customer_id"),
        F.when(valid, F.col("country")).alias("country"),
    )


def typed_lines(parsed: DataFrame) -> DataFrame:
    """The valid lines as typed invoice lines, keyed by file and line number."""
    return parsed.where(F.col("outcome") == "valid").select(*TYPED_COLUMNS)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """The quarantined lines with the reason they failed."""
    return parsed.where(F.col("outcome") == "rejected").select(*REJECT_COLUMNS)


def read_transactions(spark: SparkSession, path: str, encoding: str = "ISO-8859-1") -> DataFrame:
    """Headed CSV export files as typed invoice lines (invalid lines dropped).

    Files are read with the splittable text source, whose strings keep each
    line's raw bytes; casting back to binary and decoding as ``encoding`` then
    goes through ``parse_extract``, so a malformed line never aborts the read
    and the same rules apply as for the line table.
    """
    raw = spark.read.text(path)
    extract = raw.select(
        F.input_file_name().alias("file_name"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.col("value").cast("binary").alias("raw"),
    )
    return typed_lines(parse_extract(extract, encoding)).drop("file_name", "line_no")
