"""Control group jobs scale their partition count with the row count after join fan-out."""

import re

import pytest

from dayzero.customers.controls import matched_control_lift, stockpiling_test
from dayzero.definitions import load_sql_definitions
from dayzero.operators import skew
from tests.compare import assert_same_rows, run_sql
from tests.plans import get_physical_plan
from tests.tables import line, order, sku_row


@pytest.mark.parametrize("job", [matched_control_lift, stockpiling_test])
def test_partition_count_scales_with_user_days_times_nearby_promo_days(
    spark, given, monkeypatch, job
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 10, raising=False)
    orders = [
        order(10 * user + offset, user, offset)
        for user in range(1, 11)
        for offset in (-1, 0, 4)
    ]
    sku_rows = [sku_row(on=offset) for offset in (0, 1, 2)]
    data_dir = given(
        campaign_skus=sku_rows, app_orders=orders * 2, order_lines=[line(10)]
    )
    result = job(spark, data_dir)
    assert re.search(
        r"hashpartitioning\(user_id#\w+, 9\), REPARTITION_BY_NUM",
        get_physical_plan(result),
    )
    assert_same_rows(result, run_sql(load_sql_definitions()[job.__name__], data_dir))
