"""Loading raw text datasets: column checks, coercions, identifiers and keys."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from costwatch.functions.text import normalise_identifiers
from costwatch.schemas import SPECS
from costwatch.sources.csv import read_raw
from costwatch.sources.ingest import (KeyViolationError, MissingColumnsError, coerce_date, coerce_decimal,
                                      coerce_int, conform, key_violations, require_columns)
from costwatch.sources.staging import StagingStore, load_all
from tests.builders import frame, write_csv


def text_frame(spark, cols, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))


def test_missing_file_names_the_path(spark, scratch):
    path = f"{scratch}/nowhere/project_master.csv"
    with pytest.raises(FileNotFoundError, match="nowhere/project_master.csv"):
        read_raw(spark, path)


def test_two_missing_columns_in_one_error(spark):
    cols = [c for c in SPECS["purchase_orders"].columns if c not in ("po_date", "po_status")]
    df = text_frame(spark, cols, [])
    with pytest.raises(MissingColumnsError) as e:
        require_columns(df, SPECS["purchase_orders"])
    assert e.value.missing == ["po_date", "po_status"]


def test_payment_date_is_optional(spark):
    cols = [c for c in SPECS["vendor_invoices"].columns if c != "payment_date"]
    df = text_frame(spark, list(reversed(cols)), [tuple(reversed(["N1", "PO1", "P1", "C1", "7", "10.50",
                                                                  "2024-01-01", "Paid", "2024-02-01"]))])
    out = conform(df, SPECS["vendor_invoices"]).collect()[0]
    assert out.payment_date is None and out.invoice_amount == D("10.50") and out.vendor_id == 7
    assert out.invoice_number == "N1" and out.due_date == dt.date(2024, 2, 1)


def test_csv_round_trip_binds_by_header_and_keeps_text(spark, scratch):
    # Made-up values with quotes, commas, tabs and a line break.
    rows = [("PO1 ", 'say "hi", ok', "P\t1", None), ("PO2", "line\nbreak", "P2", "")]
    df = text_frame(spark, ["po_number", "contract_id", "project_id", "cost_code"], rows)
    write_csv(df.select("cost_code", "project_id", "contract_id", "po_number"), f"{scratch}/po.csv")
    back = read_raw(spark, f"{scratch}/po.csv").select("po_number", "contract_id", "project_id", "cost_code")
    got = sorted(tuple(r) for r in back.collect())
    # An empty text field reads back as NULL: CSV cannot tell empty text from a missing value.
    assert got == [("PO1 ", 'say "hi", ok', "P\t1", None), ("PO2", "line\nbreak", "P2", None)]


def test_large_file_is_parsed_in_pieces_unless_fields_break_lines(spark, scratch):
    # Made-up values; the second file has a line break within quotes.
    for name, last in (("plain", '"a ""b"", c"'), ("broken", '"a\nb"')):
        with open(f"{scratch}/{name}.csv", "w") as f:
            f.write("id,note\n" + "".join(f'{k},"x, {k}"\n' for k in range(2000)) + f"2000,{last}\n")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        plain, broken = (read_raw(spark, f"{scratch}/{name}.csv") for name in ("plain", "broken"))
        assert plain.rdd.getNumPartitions() > 1
        for df, last in ((plain, 'a "b", c'), (broken, "a\nb")):
            assert sorted((int(r.id), r.note) for r in df.collect()) == [*((k, f"x, {k}") for k in range(2000)), (2000, last)]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_header_only_file_gives_no_rows(spark, scratch):
    p = f"{scratch}/accruals.csv"
    with open(p, "w") as f:
        f.write(",".join(SPECS["accruals"].columns) + "\n")
    df = read_raw(spark, p)
    assert df.count() == 0 and set(SPECS["accruals"].columns) <= set(df.columns)


def test_coercions_keep_rows_and_null_bad_values(spark):
    df = text_frame(spark, ["d", "a", "i"], [
        ("2024-02-30", "1,000", "30.0"), ("soon", "abc", "30.5"), (" 2024-01-10\t", "1e3", "45"),
        ("2024-01-10", "1500612.775", None), (None, "", "x")])
    out = df.select(coerce_date(F.col("d")).alias("d"), coerce_decimal(F.col("a")).alias("a"),
                    coerce_int(F.col("i")).alias("i")).collect()
    assert [tuple(r) for r in out] == [
        (None, None, 30), (None, None, None), (dt.date(2024, 1, 10), D("1000.00"), 45),
        (dt.date(2024, 1, 10), D("1500612.78"), None), (None, None, None)]


def test_identifiers_trimmed_status_untouched(spark):
    df = text_frame(spark, ["invoice_number", "project_id", "payment_status"],
                    [(" N1\t", " P1 ", " Unpaid"), ("   ", "P 2", "paid")])
    out = [tuple(r) for r in normalise_identifiers(df).collect()]
    assert out == [("N1", "P1", " Unpaid"), (None, "P 2", "paid")]
    again = [tuple(r) for r in normalise_identifiers(normalise_identifiers(df)).collect()]
    assert again == out


def test_key_check_padding_is_not_a_duplicate(spark):
    po = frame(spark, "purchase_orders", [{"po_number": "PO1"}, {"po_number": " PO2\t"}, {"po_number": "PO2"},
                                          {"po_number": "PO3"}, {"po_number": None}])
    rows = key_violations(normalise_identifiers(po), SPECS["purchase_orders"]).collect()
    assert sorted((r.issue, r.key_value, r.row_count) for r in rows) == [
        ("duplicate_key", "PO2", 2), ("null_key", None, 1)]


def _sources(spark, **over):
    base = {name: frame(spark, name, []) for name in SPECS}
    base.update({k: frame(spark, k, v) for k, v in over.items()})
    return base


def test_repeated_po_fails_before_any_write(spark, scratch):
    store = StagingStore(spark, f"{scratch}/wh")
    src = _sources(spark, purchase_orders=[{"po_number": "PO1"}, {"po_number": "PO1"}])
    with pytest.raises(KeyViolationError):
        load_all(store, src)
    assert not any(store.exists(spec.target) for spec in SPECS.values())


def test_repeated_invoice_number_loads_and_reload_is_not_doubled(spark, scratch):
    store = StagingStore(spark, f"{scratch}/wh")
    inv = [{"invoice_number": "N1", "invoice_amount": D("1.00")}, {"invoice_number": "N1", "invoice_amount": D("1.00")}]
    src = _sources(spark, vendor_invoices=inv, project_master=[{"project_id": "001"}])
    for _ in range(2):
        report = {r.dataset: r.row_count for r in load_all(store, src).collect()}
    assert report["vendor_invoices"] == 2
    assert store.read("stg_vendor_invoices").count() == 2
    assert store.read("stg_project_master").collect()[0].project_id == "001"


def test_rows_of_commas_only_fail_on_null_keys(spark, scratch):
    store = StagingStore(spark, f"{scratch}/wh")
    src = _sources(spark, project_master=[{}, {}])
    with pytest.raises(KeyViolationError, match="project_master null_key"):
        load_all(store, src)


def test_load_in_another_date_format_and_its_losses(spark, scratch):
    from costwatch.sources.ingest import DEFAULT_NULL_TOKENS, load_losses

    spec = SPECS["vendor_invoices"]
    # Made-up invoices with missing values written as text.
    rows = [("NA", "NA", "P1", "C1", "7", "1,000.00", "31/01/2024", "Unpaid", "NULL", "01/03/2024"),
            ("N2", " NA", "P1", "C1", "x", "5", "2024-01-31", "null", None, "30/02/2024")]
    text_frame(spark, spec.columns, rows).coalesce(1).write.option("header", True).csv(f"{scratch}/i.csv")
    raw = read_raw(spark, f"{scratch}/i.csv", null_tokens=DEFAULT_NULL_TOKENS)
    a, b = conform(raw, spec, ["dd/MM/yyyy"]).orderBy("vendor_id", ascending=False).collect()
    assert (a.invoice_number, a.po_number, a.due_date, a.payment_date) == (None, None, dt.date(2024, 3, 1), None)
    assert b.payment_status is None and b.invoice_number == "N2"
    lost = {r.column_name: (r.value_count, r.lost_count, r.lost_example) for r in load_losses(raw, spec, ["dd/MM/yyyy"]).collect()}
    assert lost == {"vendor_id": (2, 1, "x"), "invoice_amount": (2, 1, "1,000.00"), "invoice_date": (2, 1, "2024-01-31"),
                    "payment_date": (0, 0, None), "due_date": (2, 1, "30/02/2024")}
