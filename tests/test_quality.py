"""Test the data quality check options. Check results are compared with the reference SQL elsewhere."""

from pathlib import Path

import pytest

from tests.support import to_multiset
from tiffin.errors import DataQualityError
from tiffin.plans.views import DerivedModel
from tiffin.plans.warehouse import Warehouse
from tiffin.quality import required_fields, value_rules
from tiffin.quality.unloaded import UNLOADED_DOCUMENTS, record_unloaded_documents
from tiffin.queries import quality
from tiffin.sources.feeds import Feeds


@pytest.fixture
def payments(spark):
    texts = [
        '{"n": 1, "paid": -1e400}',
        '{"n": 100000000000000000000000000000000000000000, "paid": "1e2"}',
        '{"n": 1, "paid": 0}',
    ]
    rows = [
        (load_id, "key", text)
        for load_id, text in enumerate([*texts, '{"n": -1.0, "paid": "-2"}'])
    ]
    return {
        "payments": spark.createDataFrame(
            rows * 2, "load_id long, object_id string, object_value string"
        )
    }


def test_required_fields_are_configurable_and_rows_are_deduplicated(
    warehouse, payments
):
    field_specs = {
        "payments": [required_fields.smallint("n"), required_fields.money("paid")]
    }
    violations_df = required_fields.check_required_fields(
        warehouse, payments, field_specs
    )
    expected = [
        (0, "paid", "too_large"),
        (1, "n", "too_large"),
        (1, "paid", "wrong_type"),
        (3, "n", "wrong_type"),
    ]
    assert to_multiset(
        violations_df.select("load_id", "field_name", "problem")
    ) == to_multiset(expected)
    snapshot = warehouse.table("payments_checked").snapshot()
    assert (snapshot.rows().count(), snapshot.all_rows().count()) == (1, 4)


def test_value_rules_are_configurable_and_quarantined_rows_list_all_violations(
    spark, warehouse, payments
):
    rules = {
        "payments": {
            "count_sign": value_rules.non_negative("n"),
            "paid_sign": value_rules.non_negative("paid"),
        }
    }
    with pytest.raises(DataQualityError):
        value_rules.check_value_rules(
            Warehouse(spark, warehouse.root, strict=True), payments, rules
        )
    assert not Path(warehouse.root).exists()
    value_rules.check_value_rules(warehouse, payments, rules)
    quarantined_df = (
        warehouse.table(value_rules.RULE_VIOLATIONS).snapshot().quarantined()
    )
    assert to_multiset(quarantined_df.select("load_id", "rule")) == to_multiset(
        [(0, "paid_sign"), (3, "count_sign, paid_sign")]
    )


@pytest.mark.parametrize("check", [quality.check_unique, quality.check_foreign_keys])
def test_key_checks_fail_in_strict_mode(spark, dirty_folder, check):
    with pytest.raises(DataQualityError):
        check(spark, dirty_folder, strict=True)


def test_unloaded_documents_are_stored_with_raw_json(spark, dirty_folder, warehouse):
    feeds = Feeds(spark, dirty_folder)
    record_unloaded_documents(warehouse, feeds, DerivedModel(feeds))
    pending_df = (
        warehouse.table(UNLOADED_DOCUMENTS)
        .snapshot()
        .pending()
        .where("feed = 'orders'")
    )
    columns = ("load_id", "object_value")
    assert (
        to_multiset([])
        < to_multiset(pending_df.select(*columns))
        < to_multiset(feeds.table("order_docs").select(*columns))
    )
