"""Edge cases of cleaning, casting, MRR arithmetic, version picking and the
merge writer, on small rows built here (all made up for the test)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from mrrkit.functions import columns as C
from mrrkit.operators import enrich, metrics, staging
from mrrkit.session import job_database
from mrrkit.sources import tables
from tests.test_golden import U, raw_tables


def test_cleaning_keeps_tabs_and_is_idempotent(spark):
    df = spark.createDataFrame([(" a b ",), ("\tx ",), ("",), (None,), ("straße",)], "v string")
    once = df.select(C.clean_text("v", "_S").alias("v"))
    twice = once.select(C.clean_text("v", "_S").alias("v"))
    assert [r.v for r in once.collect()] == ["A B", "\tX", "_S", "_S", "STRASSE"]
    assert once.collect() == twice.collect()


def test_money_casts_round_or_fail(spark):
    ok = spark.createDataFrame([("1.005",)], "v string").select(C.to_money("v").alias("v")).first().v
    assert ok == D("1.01")
    for bad in ("", "100000000"):
        with pytest.raises(PySparkException):
            spark.createDataFrame([(bad,)], "v string").select(C.to_money("v")).collect()


def _priced(spark, period, price, discount):
    df = spark.createDataFrame(
        [("PAID", dt.date(2024, 1, 5), D(1), "P", period, D(price), None if discount is None else D(discount))],
        "payment_status string, paid_date date, user_id decimal(38,0), plan_id string, billing_period string, "
        "list_price_usd decimal(10,2), discount_pct decimal(5,2)",
    )
    return enrich.user_mrr(df).first().mrr_net_usd


def test_mrr_price_rules(spark):
    assert _priced(spark, "MONTHLY", "10.00", "10.00") == D("-90.00")
    assert _priced(spark, "YEARLY", "10.00", "0.25") == D("0.62")
    assert _priced(spark, "MONTHLY", "10.00", None) == D("10.00")


def test_null_update_time_wins_and_ties_are_stable(spark):
    rows = [
        ("7", "a@x", "A", "us", None, "ads", "false", "2024-05-01"),
        ("7", "b@x", "A", "us", None, "ads", "false", None),
        ("8", "c@x", "C", "us", None, "ads", "false", "2024-05-01"),
        ("8", "d@x", "C", "fr", None, "ads", "false", "2024-05-01"),
    ]
    users = staging.stage_users(spark.createDataFrame(rows, ", ".join(f"{c} string" for c in U)))
    picks = {r.user_id: r.email for r in enrich.current_users(users).collect()}
    assert picks[D(7)] == "B@X"
    for n in (1, 3, 7):
        again = {r.user_id: r.email for r in enrich.current_users(users.repartition(n)).collect()}
        assert again == picks


def test_user_key_is_md5_of_plain_digits(spark):
    df = spark.createDataFrame([(D(1),)], "user_id decimal(38,0)")
    assert df.select(C.surrogate_key("user_id")).first()[0] == "c4ca4238a0b923820dcc509a6f75849b"


def test_null_month_gives_two_kpi_rows(spark):
    base = list(raw_tables(spark).payments.collect())
    extra = ("p0", "s1", "1", None, "10.00", "1.00", "0.00", "paid", "2024-01-01")
    from mrrkit.plans.build import Models, Warehouse, store_facts

    raw = raw_tables(spark, [tuple(r) for r in base] + [extra])
    facts = store_facts(spark, Models(raw), Warehouse(job_database(spark, "null-month")))
    kpis = metrics.executive_kpis(facts.mrr_fact, facts.payments_fact)
    assert kpis.where(F.col("month").isNull()).count() == 2


def _fact(spark, rows):
    return spark.createDataFrame(rows, "payment_id string, paid_date date, amount decimal(10,2)")


def test_merge_moves_a_row_and_empties_its_old_month(spark):
    table = f"{job_database(spark, 'merge-move')}.t"
    tables.replace_table(spark, _fact(spark, [("a", dt.date(2024, 1, 3), D(1)), ("b", dt.date(2024, 2, 3), D(2))]),
                         table, month_col="paid_date")
    out = tables.merge_into_table(spark, _fact(spark, [("a", dt.date(2024, 3, 1), D(5))]), table, ["payment_id"],
                                  "paid_date")
    assert sorted(tuple(r) for r in out.collect()) == [("a", dt.date(2024, 3, 1), D(5)), ("b", dt.date(2024, 2, 3), D(2))]
    months = {r[0] for r in tables.read_table(spark, table, keep_partition=True).select(tables.PART_COL).collect()}
    assert dt.date(2024, 1, 1) not in months


def test_merge_refuses_a_stored_key_twice_and_inserts_null_keys(spark):
    table = f"{job_database(spark, 'merge-keys')}.t"
    tables.replace_table(spark, _fact(spark, [("a", dt.date(2024, 1, 3), D(1))]), table, month_col="paid_date")
    twice = _fact(spark, [("a", dt.date(2024, 1, 4), D(2)), ("a", dt.date(2024, 1, 5), D(3))])
    with pytest.raises(tables.MergeError):
        tables.merge_into_table(spark, twice, table, ["payment_id"], "paid_date")
    assert [tuple(r) for r in tables.read_table(spark, table).collect()] == [("a", dt.date(2024, 1, 3), D(1))]
    new_twice = _fact(spark, [("n", dt.date(2024, 1, 4), D(2)), ("n", dt.date(2024, 1, 5), D(3))])
    assert tables.merge_into_table(spark, new_twice, table, ["payment_id"], "paid_date").count() == 3
    null_key = _fact(spark, [(None, dt.date(2024, 1, 6), D(4))])
    tables.merge_into_table(spark, null_key, table, ["payment_id"], "paid_date")
    out = tables.merge_into_table(spark, null_key, table, ["payment_id"], "paid_date")
    assert out.where(F.col("payment_id").isNull()).count() == 2


def test_merge_follows_a_schema_change(spark):
    table = f"{job_database(spark, 'merge-schema')}.t"
    tables.replace_table(spark, _fact(spark, [("a", dt.date(2024, 1, 3), D(1))]), table, month_col="paid_date")
    batch = spark.createDataFrame([("b", dt.date(2024, 2, 3), True)], "payment_id string, paid_date date, flag boolean")
    out = tables.merge_into_table(spark, batch, table, ["payment_id"], "paid_date")
    assert out.columns == ["payment_id", "paid_date", "flag"]
    assert sorted((r.payment_id, r.flag) for r in out.collect()) == [("a", None), ("b", True)]


def test_empty_stored_table_stays_readable_and_loads_nothing(spark):
    table = f"{job_database(spark, 'merge-empty')}.t"
    tables.replace_table(spark, _fact(spark, []), table, month_col="paid_date")
    assert tables.read_table(spark, table).count() == 0
    assert tables.high_water_mark(spark, table, "paid_date") is None


def _stop(*args):
    raise InterruptedError("stopped before the new version became current")


def test_stopped_merge_leaves_the_old_rows_and_can_run_again(spark, monkeypatch):
    table = f"{job_database(spark, 'merge-stop')}.t"
    old = [("a", dt.date(2024, 1, 3), D(1)), ("b", dt.date(2024, 2, 3), D(2))]
    tables.replace_table(spark, _fact(spark, old), table, month_col="paid_date")
    merge = lambda: tables.merge_into_table(
        spark, _fact(spark, [("a", dt.date(2024, 1, 3), D(7)), ("c", dt.date(2024, 3, 3), D(3))]), table,
        ["payment_id"], "paid_date",
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(tables, "switch_version", _stop)
        merge()
    assert sorted(tuple(r) for r in tables.read_table(spark, table).collect()) == old
    assert sorted(tuple(r) for r in merge().collect()) == [
        ("a", dt.date(2024, 1, 3), D(7)), ("b", dt.date(2024, 2, 3), D(2)), ("c", dt.date(2024, 3, 3), D(3)),
    ]


def test_merge_leaves_other_months_files_and_running_queries_alone(spark):
    table = f"{job_database(spark, 'merge-files')}.t"
    null_month = ("n", None, D(9))
    rows = [("a", dt.date(2024, 1, 3), D(1)), ("b", dt.date(2024, 2, 3), D(2)), null_month]
    before = tables.replace_table(spark, _fact(spark, rows), table, month_col="paid_date")
    files = set(before.inputFiles())
    after = tables.merge_into_table(spark, _fact(spark, [("b", dt.date(2024, 2, 9), D(5))]), table, ["payment_id"], "paid_date")
    assert len(files) == 3 and len(files & set(after.inputFiles())) == 2
    assert sorted(map(str, before.collect())) == sorted(map(str, _fact(spark, rows).collect()))
    assert {tuple(r) for r in after.collect()} == {rows[0], ("b", dt.date(2024, 2, 9), D(5)), null_month}
    assert tables.high_water_mark(spark, table, "paid_date") == dt.date(2024, 2, 9)


def test_stopped_replace_leaves_the_old_rows(spark, monkeypatch):
    table = f"{job_database(spark, 'replace-stop')}.t"
    old, new = ("a", dt.date(2024, 1, 3), D(1)), ("b", dt.date(2024, 2, 3), D(2))
    tables.replace_table(spark, _fact(spark, [old]), table, month_col="paid_date")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(tables, "switch_version", _stop)
        tables.replace_table(spark, _fact(spark, [new]), table, month_col="paid_date")
    assert [tuple(r) for r in tables.read_table(spark, table).collect()] == [old]
    assert [tuple(r) for r in tables.replace_table(spark, _fact(spark, [new]), table, "paid_date").collect()] == [new]


def test_plan_has_no_python_and_prunes_columns(spark, source_dir):
    from mrrkit.plans.reports import models_of

    m = models_of(spark, source_dir)
    plan = m.user_mrr._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "raw_payments" in line]
    assert scan and all("amount_usd" not in line.split("ReadSchema")[1] for line in scan)

