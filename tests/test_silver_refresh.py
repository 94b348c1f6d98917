"""Tests for key-lookup and bulk refreshes of the fact table from Silver, with synthetic uploads."""

from unittest.mock import patch

import pytest

from tests.support import make_master_data, payment_text, rows, upload
from tillhouse.jobs import fact_load
from tillhouse.jobs.bronze import ingest_new_files
from tillhouse.jobs.silver import load_uploads_to_silver
from tillhouse.model import ACCOUNT_FEED, DETAIL_FEED, FACT
from tillhouse.sources.landing import LandingFolder


@pytest.mark.parametrize(("bystanders", "searches"), [(1, 0), (100, 4)])
def test_refresh_uses_key_lookups_only_when_few_rows_change(
    spark, lake, tmp_path, bystanders, searches
):
    landing = LandingFolder(spark, str(tmp_path / "landing"))
    master_data = make_master_data(spark)

    def run_pipeline(batch_id):
        ingest_new_files(lake, landing, batch_id)
        load_uploads_to_silver(lake, master_data.lookup_codes, batch_id)
        fact_load.refresh_fact_from_silver(lake, master_data.quotes, batch_id)

    unchanged_ids = sorted(f"U{n}" for n in range(bystanders))
    upload(landing, "first.json", *map(payment_text, ["T1", "T2", *unchanged_ids]))
    run_pipeline("run-1")
    upload(
        landing,
        "older.json",
        payment_text("T1", "7", paid=1, version=1),
        source=ACCOUNT_FEED,
    )
    header = "transaction_id,transaction_method,in_fee,update_date"
    upload(landing, "fees.csv", header, "T2,TAP,3,2025-01-03", source=DETAIL_FEED)
    with patch.object(fact_load, "look_up", wraps=fact_load.look_up) as lookup_spy:
        run_pipeline("run-2")
    assert lookup_spy.call_count == searches
    assert rows(
        lake.table(FACT).read(), "transaction_id", "amount", "in_fee", "etl_batch_id"
    ) == [
        ("T1", 100, None, "run-2"),
        ("T2", 100, 3, "run-2"),
        *((id, 100, None, "run-1") for id in unchanged_ids),
    ]
