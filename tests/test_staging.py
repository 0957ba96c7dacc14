"""Staging tables: whole-table replacement, restart after a stop, incremental apply."""

from decimal import Decimal as D

from costwatch.schemas import SPECS
from costwatch.sources.ingest import conform
from costwatch.sources.staging import StagingStore, in_parts, incremental_load, load_all
from tests.builders import frame


def _sources(spark, **over):
    base = {name: frame(spark, name, []) for name in SPECS}
    base.update({k: frame(spark, k, v) for k, v in over.items()})
    return base


def test_overwrite_replaces_larger_earlier_write(spark, scratch):
    store = StagingStore(spark, f"{scratch}/wh")
    big = frame(spark, "accruals", [{"accrual_id": f"A{i}"} for i in range(10)])
    small = frame(spark, "accruals", [{"accrual_id": "A1"}, {"accrual_id": "A2"}])
    assert store.overwrite(big, "stg_accruals") == 10
    assert store.overwrite(small, "stg_accruals") == 2
    assert sorted(r.accrual_id for r in store.read("stg_accruals").collect()) == ["A1", "A2"]


def test_rerun_after_stop_leaves_clean_tables(spark, scratch):
    store = StagingStore(spark, f"{scratch}/wh")
    src = _sources(spark, purchase_orders=[{"po_number": "PO1"}, {"po_number": "PO2"}],
                   vendor_invoices=[{"invoice_number": "N1"}, {"invoice_number": "N1"}])
    old = dict(src)
    old["purchase_orders"] = frame(spark, "purchase_orders", [{"po_number": "OLD"}])
    load_all(store, old)
    # A stopped attempt: new POs written, invoices half-written beside the old ones.
    store.overwrite(conform(src["purchase_orders"], SPECS["purchase_orders"]), "stg_purchase_orders")
    conform(src["vendor_invoices"], SPECS["vendor_invoices"]).limit(1).write.parquet(f"{store.path('stg_vendor_invoices')}/load_part=99")
    report = {r.dataset: r.row_count for r in load_all(store, src).collect()}
    assert report["purchase_orders"] == 2 and report["vendor_invoices"] == 2
    assert sorted(r.po_number for r in store.read("stg_purchase_orders").collect()) == ["PO1", "PO2"]
    assert store.read("stg_vendor_invoices").count() == 2


def test_incremental_changes_touch_only_what_they_name(spark, scratch):
    store = StagingStore(spark, f"{scratch}/wh")

    def invoice(number, amount, project="P1", vendor=1):
        return {"invoice_number": number, "project_id": project, "vendor_id": vendor, "invoice_amount": D(amount)}

    load_all(store, _sources(
        spark, purchase_orders=[{"po_number": "PO1", "po_amount": D("1.00")}, {"po_number": "PO2", "po_amount": D("2.00")}],
        vendor_invoices=[invoice("N1", "1.00"), invoice("N1", "1.50"), invoice("N1", "9.00", vendor=2), invoice("N2", "2.00"), invoice(None, "3.00")]))
    changes = {
        "purchase_orders": frame(spark, "purchase_orders", [{"po_number": " PO2", "po_amount": D("5.00")},
                                                             {"po_number": "PO3", "po_amount": D("3.00")}]),
        "vendor_invoices": frame(spark, "vendor_invoices", [invoice("N1", "4.00"), invoice("N3", "6.00"),
                                                             invoice(None, "3.00"), invoice(None, "7.00")]),
    }
    for _ in range(2):  # the second time changes nothing
        incremental_load(store, changes)
        pos = {r.po_number: r.po_amount for r in store.read("stg_purchase_orders").collect()}
        assert pos == {"PO1": D("1.00"), "PO2": D("5.00"), "PO3": D("3.00")}
        inv = sorted((r.invoice_number or "", r.vendor_id, str(r.invoice_amount)) for r in store.read("stg_vendor_invoices").collect())
        assert inv == [("", 1, "3.00"), ("", 1, "7.00"), ("N1", 1, "4.00"), ("N1", 2, "9.00"), ("N2", 1, "2.00"), ("N3", 1, "6.00")]


def test_changes_rewrite_only_the_parts_of_their_keys(spark, scratch):
    import glob

    store = StagingStore(spark, f"{scratch}/wh")
    load_all(store, _sources(spark, purchase_orders=[{"po_number": f"PO{k}", "po_amount": D("1.00")} for k in range(300)]))
    before = set(glob.glob(f"{scratch}/wh/stg_purchase_orders/load_part=*/*.parquet"))
    report = incremental_load(store, {"purchase_orders": frame(spark, "purchase_orders", [{"po_number": "PO7", "po_amount": D("2.00")}])}).collect()
    assert [tuple(r) for r in report] == [("purchase_orders", "stg_purchase_orders", 1, 300)]
    after = set(glob.glob(f"{scratch}/wh/stg_purchase_orders/load_part=*/*.parquet"))
    assert len(before) > 10 and len(before - after) == 1
    assert incremental_load(store, {"accruals": frame(spark, "accruals", [])}).collect()[0].changed_rows == 0


def test_invoices_are_loaded_without_moving_them(spark):
    invoices = frame(spark, "vendor_invoices", [{"invoice_number": f"N{k}", "vendor_id": 1} for k in range(50)])
    plan = in_parts(invoices, SPECS["vendor_invoices"])._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_changed_rows_are_written_without_moving_them(spark, scratch, monkeypatch):
    invoices = [{"invoice_number": f"N{k}", "vendor_id": 1, "invoice_amount": D(k)} for k in range(50)]
    store, merged = StagingStore(spark, f"{scratch}/wh"), []
    load_all(store, _sources(spark, vendor_invoices=invoices))
    monkeypatch.setattr(store, "replace_parts", lambda df, table: merged.append(df))
    incremental_load(store, {"vendor_invoices": frame(spark, "vendor_invoices", invoices)})
    assert merged[0].count() == 50
    assert merged[0]._jdf.queryExecution().optimizedPlan().toString().startswith("Union")


def test_sql_views_read_like_the_operators(spark, scratch, data_root):
    import datetime as dt

    from costwatch import Settings
    from costwatch.operators import model
    from costwatch.plans.run import register_views
    from costwatch.sources.staging import parquet_sources
    from tests.compare import rows_of

    d = f"{data_root}/sf0.001"
    s = Settings(as_of=dt.date(2026, 3, 31))
    store = StagingStore(spark, f"{scratch}/wh")
    load_all(store, parquet_sources(spark, d))
    names = {r.name: r.kind for r in register_views(store, s).collect()}
    assert len(names) == 15 and names["stg_accruals"] == "table" and names["vw_portfolio_risk"] == "view"
    staged = store.tables()
    via_sql = sorted(rows_of(spark.sql("SELECT * FROM vw_unified_cost"))[1])
    direct = sorted(rows_of(model.unified_cost(staged, s))[1])
    assert via_sql == direct
    assert spark.sql("SELECT count(*) AS n FROM stg_vendor_invoices").collect()[0].n == \
        spark.read.parquet(f"{d}/vendor_invoices.parquet").count()


def test_full_run_from_csv_files(spark, scratch):
    import datetime as dt

    from costwatch import Settings
    from costwatch.plans.run import run_all
    from tests.builders import write_csv
    from costwatch.sources.staging import csv_sources
    from tests.builders import golden

    t = golden(spark)
    for name, df in t.items():
        write_csv(df, f"{scratch}/landing/{name}.csv")
    s = Settings(as_of=dt.date(2024, 6, 30))
    from_csv = StagingStore(spark, f"{scratch}/wh_csv")
    totals = run_all(from_csv, csv_sources(spark, f"{scratch}/landing"), s).collect()[0]
    assert (totals.total_rules, totals.passed, totals.failed, totals.total_exposure_cr) == (9, 0, 9, D("223.01"))
    direct = StagingStore(spark, f"{scratch}/wh_direct")
    load_all(direct, dict(t.items()))
    for spec in SPECS.values():
        a, b = from_csv.read(spec.target), direct.read(spec.target)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, spec.name
