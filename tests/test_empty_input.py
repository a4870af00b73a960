"""Test that jobs complete and leave a new warehouse empty when its topics contain no valid messages."""

import pytest
from tallyhouse.plans.jobs import JOBS, count_output_rows
from tallyhouse.plans.reports import REPORTS
from tallyhouse.sources.messages import TOPICS
from tallyhouse.streaming.runner import process_all
from tests.support.background import computing, get_selected_test_params
from tests.support.shop import ShopDataBuilder


@pytest.fixture(scope="module")
def useless_dir(tmp_path_factory) -> str:
    shop = ShopDataBuilder(tmp_path_factory.mktemp("useless"))
    for topic in TOPICS.values():
        shop.send(topic, None)
    return shop.land()


@pytest.fixture(scope="module")
def empty_results(spark, useless_dir, request):
    report_names = [params["name"] for params in get_selected_test_params(request)]
    with computing(
        spark, {name: (REPORTS[name], useless_dir) for name in report_names}
    ) as results:
        yield results


def test_null_payloads_populate_only_quarantine_tables(spark, useless_dir):
    jobs = list(JOBS.values())
    counts_df = count_output_rows(process_all(spark, useless_dir, *jobs), jobs).filter(
        "row_count > 0"
    )
    assert dict(counts_df.collect()) == {
        "log_validation.ods_log_quarantine": 1,
        "cdc_demultiplex.ods_db_quarantine": 1,
    }
