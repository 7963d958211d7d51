"""Test shuffles, materialization and completeness for large batches of bills."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.functions import count, expr

from meterflow.operators.joins import compute_id_ranges
from meterflow.plans.billing.extract import extract_bills
from meterflow.plans.billing.load import USAGE_DATA
from meterflow.plans.billing.source import BillingSource
from meterflow.sources.tables import conform_to_schema
from meterflow.streaming.billing import start_bill_load
from meterflow.streaming.inbox import write_delivery
from tests.comparison import collect_sorted_rows

LARGE_TABLES = ["invoice_master", "meter_reading", "meters_to_bill", "account_usage"]

# Synthetic test data: account ``id`` has one bill for ``id`` dollars.
COLUMNS = {
    "billing_summary": "id bill_id, '2024-03-08' dts, '2024-03-08 20:00' posted_at",
    "invoice_master": "id invoiceno, id bill_key, id accountno, id amount",
    "meter_reading": """2 * id + 1 reading_id, id bill_id, 'M' meterno, '2024-03-07' reading_date,
        'R' rate_code, 'Y' billed, array(struct('energy', 0, array(950))) details""",
    "meters_to_bill": """id accountno, 'M' meterno, 2 * id frommeterreadingid,
        2 * id + 1 tometerreadingid, 'Y' billed""",
    "account_usage": "2 * id reading_id, 'R' rate_code, 'T' usage_type, '2024-02-06' reading_date",
}


@pytest.fixture
def books_of(spark, table, tmp_path):
    def create_billing_source(num_accounts):
        for name, columns in COLUMNS.items():
            df = spark.sql(f"SELECT {columns} FROM range(0, {num_accounts}, 1, 2)")
            conform_to_schema(df, name).write.parquet(f"{tmp_path}/{name}.parquet")
        codes = [
            ("energy", "rate_item_type", "T", "class"),
            ("class", "reading_class", "KWH"),
        ]
        table("code_lists", *codes).write.parquet(f"{tmp_path}/code_lists.parquet")
        return BillingSource.read(spark, str(tmp_path))

    return create_billing_source


def test_large_batch_is_pruned_without_joins_or_materialization(books_of, plans_run):
    source = books_of(150_000).with_bills("bill_id >= 30000")
    totals = []
    pruned_source = source.narrowed()
    for name in LARGE_TABLES:
        assert set(getattr(pruned_source, name).inputFiles()) == set(
            getattr(source, name).inputFiles()
        )
        assert getattr(pruned_source, name).count() == 120_000
    bills_df = extract_bills(pruned_source)
    plans = plans_run(
        lambda: totals.extend(
            collect_sorted_rows(bills_df, "count(*)", "sum(billed_amount)")
        )
    )
    assert totals == [(120_000, sum(range(30_000, 150_000)))]
    for join_key in ("bill_key", "bill_id", "tometerreadingid", "reading_id"):
        assert f"GreaterThanOrEqual({join_key}," in plans


@pytest.mark.parametrize("step, is_picked_out", [(2, False), (10, True)])
def test_prunes_by_exact_key_only_for_sparse_ids(
    books_of, monkeypatch, step, is_picked_out
):
    monkeypatch.setattr("meterflow.plans.billing.source.FEW_BILLS", 10)
    pruned_source = books_of(1_000).with_bills(f"bill_id % {step} = 0").narrowed()
    expected = [(n, n) for n in range(0, 1_000, step)]
    assert (pruned_source.invoice_master.count() == len(expected)) == is_picked_out
    assert (
        sorted(
            collect_sorted_rows(
                extract_bills(pruned_source), "account_number", "billed_amount"
            )
        )
        == expected
    )


def test_pruning_large_batch_scans_each_table_once(books_of, rows_read, configure):
    configure({"spark.sql.files.maxRecordsPerFile": "10000"})
    source = books_of(120_000)
    # Six scans: one to materialize the bills, two of that copy, and three to get the next table's join keys.
    assert 6 * 120_000 <= rows_read(source.narrowed) < 6.5 * 120_000


@pytest.mark.parametrize("few_bills", [10, 10_000])
@pytest.mark.parametrize(
    "invoiceno",
    ["IF(bill_key > 900 OR bill_key % 7 = 0, NULL, invoiceno)", "bigint(NULL)"],
    ids=["newest lines lead nowhere", "no line leads on"],
)
def test_pruning_preserves_results_with_null_duplicate_and_outlier_ids(
    books_of, monkeypatch, few_bills, invoiceno
):
    monkeypatch.setattr("meterflow.plans.billing.source.FEW_BILLS", few_bills)
    source = books_of(1_000).with_bills("bill_id >= 500 OR bill_id = 3")
    bills_df = source.billing_summary.withColumn(
        "bill_id", expr("nullif(bill_id, 600)")
    )
    lines_df = source.invoice_master.withColumn("invoiceno", expr(invoiceno))
    source = replace(
        source,
        billing_summary=bills_df.union(bills_df),
        invoice_master=lines_df.union(lines_df),
    )
    pruned_source = source.narrowed()
    assert collect_sorted_rows(extract_bills(pruned_source)) == collect_sorted_rows(
        extract_bills(source)
    )
    assert pruned_source.meter_reading.count() <= 402


@pytest.mark.parametrize("top", [None, -(2**63), 0, 950, 2**63 - 1])
def test_id_ranges_cover_all_ids_for_any_max_id_estimate(table, top):
    ids = [-(2**63), 3, 3, *range(900, 1_000), 2**63 - 1]
    df = table("id bigint", (None,), *((n,) for n in ids))
    id_ranges, counts = compute_id_ranges(
        df, "id", counts=[count("*"), count("id")], top=top
    )
    assert len(id_ranges) <= 8 and counts == [len(ids) + 1, len(ids)]
    assert all(sum(low <= n <= high for low, high in id_ranges) == 1 for n in ids)


def test_only_bills_up_to_high_water_mark_are_joined_to_target(
    books_of, warehouse, tmp_path, plans_run
):
    source, inbox = books_of(3), tmp_path / "inbox"
    inbox.mkdir()

    def load_batch(posted_on, values_sql):
        query = f"SELECT *, '{posted_on}' posted_at FROM VALUES {values_sql} AS bills(bill_id, dts)"
        write_delivery(
            conform_to_schema(warehouse.spark.sql(query), "billing_summary"),
            str(inbox),
            posted_on,
        )
        return plans_run(
            lambda: start_bill_load(str(inbox), source, warehouse).awaitTermination()
        )

    load_batch("2024-03-08", "(0, '2024-03-08')")
    plans = load_batch(
        "2024-03-09", "(0, '2024-03-08'), (1, '2024-03-08'), (2, '2024-03-09')"
    )
    assert "GreaterThan(billing_date,2024-03-08)" in plans
    first_day = date(2024, 3, 8)
    second_day = date(2024, 3, 9)
    stored_df = warehouse.table(USAGE_DATA).read()
    assert collect_sorted_rows(
        stored_df, "account_number", "billing_date", "loaded_on"
    ) == [
        (0, first_day, first_day),
        (1, first_day, second_day),
        (2, second_day, second_day),
    ]
