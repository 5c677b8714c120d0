"""CSV extract parsing, checked on made-up lines and against a plain-Python parser."""

import csv
import datetime as dt
import io
import re
from decimal import Decimal

from churnwise.sources import csv_extract
from churnwise.sources.tables import read_input

HEADER = csv_extract.HEADER


def _extract(spark, lines):
    rows = [("made_up.csv", i + 1, line.encode("latin-1")) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no long, raw binary")


def test_parses_and_quarantines_made_up_lines(spark):
    # Made-up export lines covering quoting, Latin-1 text and each kind of fault.
    lines = [
        HEADER,
        '536365,85123A,"CAFÉ 7"" TIN, RED",6,12/1/2010 8:26,2.55,17850.0,United Kingdom\r',
        "536366,22633,,6,12/1/2010 8:28,1.85,,France",
        "",
        HEADER,
        "536367,84879,BIRD,N/A,12/1/2010 8:34,1.69,13047,United Kingdom",
        "536368,22960,JAR,6,2/30/2011 8:34,4.25,13047,United Kingdom",
        "536369,21756,BATH,3,12/1/2010 8:35,5,95,13047,United Kingdom",
        "536370,22728,ALARM,24,12/1/2010 8:45,3.75,12583",
    ]
    parsed = {r["line_no"]: r for r in csv_extract.parse_extract(_extract(spark, lines)).collect()}
    assert parsed[1]["outcome"] == "skipped" and parsed[4]["outcome"] == "skipped" and parsed[5]["outcome"] == "skipped"
    good = parsed[2]
    assert good["outcome"] == "valid" and good["description"] == 'CAFÉ 7" TIN, RED'
    assert good["customer_id"] == 17850 and good["invoice_date"] == dt.datetime(2010, 12, 1, 8, 26)
    assert good["unit_price"] == Decimal("2.550") and good["country"] == "United Kingdom"
    assert parsed[3]["description"] is None and parsed[3]["customer_id"] is None and parsed[3]["outcome"] == "valid"
    for bad in (6, 7, 8, 9):
        assert parsed[bad]["outcome"] == "rejected" and parsed[bad]["reason"]


def _python_parse(line):
    text = line.decode("latin-1")
    if text.endswith("\r"):
        text = text[:-1]
    if text.strip() == "" or text == HEADER:
        return "skipped", None
    rebuilt = re.findall(r'("(?:[^"]|"")*"|[^,"]*),', text + ",")
    if ",".join(rebuilt) != text:
        return "rejected", None
    fields = next(csv.reader(io.StringIO(text)))
    if len(fields) != 8:
        return "rejected", None
    inv, stock, desc, qty, date, price, cid, country = fields
    if "" in (inv, stock, qty, date, price, country):
        return "rejected", None
    if not re.fullmatch(r"[+-]?\d+", qty):
        return "rejected", None
    m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})", date)
    try:
        when = dt.datetime(int(m[3]), int(m[1]), int(m[2]), int(m[4]), int(m[5])) if m else None
    except ValueError:
        when = None
    if when is None or not re.fullmatch(r"[+-]?\d+(\.\d{1,3})?", price):
        return "rejected", None
    if cid and not re.fullmatch(r"[+-]?\d+(\.0*)?", cid):
        return "rejected", None
    return "valid", (inv, stock, desc or None, int(qty), when, Decimal(price), int(Decimal(cid)) if cid else None, country)


def test_matches_plain_python_parser(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        extract = read_input(spark, folder, "csv_extract")
        parsed = csv_extract.parse_extract(extract)
        got = {(r["file_name"], r["line_no"]): r for r in parsed.collect()}
        for r in extract.collect():
            outcome, values = _python_parse(r["raw"])
            mine = got[(r["file_name"], r["line_no"])]
            assert mine["outcome"] == outcome, (r["line_no"], r["raw"])
            if values:
                assert tuple(mine[c] for c in csv_extract.TYPED_COLUMNS[2:]) == values


def test_reads_latin1_files(spark, scratch):
    # A made-up export file in Latin-1 with a Windows line ending.
    path = f"{scratch}/export.csv"
    with open(path, "wb") as handle:
        handle.write((HEADER + "\r\n" + '1,A,"NAÏVE, ""BIG""",2,3/4/2011 9:05,1.5,12.0,France\r\n').encode("latin-1"))
    rows = csv_extract.read_transactions(spark, path).collect()
    assert len(rows) == 1 and rows[0]["description"] == 'NAÏVE, "BIG"' and rows[0]["customer_id"] == 12


def test_round_trip_of_generated_lines(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    text = st.text(alphabet=st.sampled_from(list('abc ,"ÉÏè-.x7')), max_size=12)
    row = st.tuples(
        st.from_regex(r"C?[0-9]{1,7}", fullmatch=True), text.filter(bool), text,
        st.integers(-10**6, 10**6), st.datetimes(dt.datetime(2000, 1, 1), dt.datetime(2030, 12, 31)),
        st.decimals(min_value=Decimal("-999"), max_value=Decimal("999"), places=3),
        st.one_of(st.none(), st.integers(0, 10**7)), text.filter(bool),
    )

    @settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
    @given(st.lists(row, min_size=1, max_size=20))
    def check(rows):
        # Made-up export rows written with Python's csv writer, then parsed back.
        lines = []
        for inv, stock, desc, qty, when, price, cid, country in rows:
            buf = io.StringIO()
            csv.writer(buf, lineterminator="").writerow([
                inv, stock, desc, qty, f"{when.month}/{when.day}/{when.year} {when.hour}:{when.minute:02d}",
                f"{price:.3f}", "" if cid is None else f"{cid}.0", country,
            ])
            lines.append(buf.getvalue())
        parsed = sorted(csv_extract.parse_extract(_extract(spark, lines)).collect(), key=lambda r: r["line_no"])
        for (inv, stock, desc, qty, when, price, cid, country), got in zip(rows, parsed):
            assert got["outcome"] == "valid", got["line"]
            assert (got["invoice_no"], got["stock_code"], got["description"], got["quantity"]) == (
                inv, stock, desc or None, qty)
            assert got["invoice_date"] == when.replace(second=0, microsecond=0)
            assert got["unit_price"] == price and got["customer_id"] == cid and got["country"] == country

    check()


def test_every_line_has_exactly_one_outcome(spark, odd_dir):
    extract = read_input(spark, odd_dir, "csv_extract")
    parsed = csv_extract.parse_extract(extract)
    assert parsed.count() == extract.count()
    typed, rejected = csv_extract.typed_lines(parsed), csv_extract.rejected_lines(parsed)
    skipped = parsed.where("outcome = 'skipped'")
    assert typed.count() + rejected.count() + skipped.count() == extract.count()
    assert rejected.where("reason IS NULL OR reason = ''").count() == 0
