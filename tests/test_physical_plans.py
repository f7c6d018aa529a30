"""Test the physical plan properties that the library's performance depends on."""

import re

import pytest

from fairtally.plans.joins import lookup_join
from fairtally.plans.limits import BROADCAST_BYTES
from fairtally.plans.ranking import top_n_per_group
from fairtally.plans.staging import snapshot
from fairtally.queries import reports
from tests.support import settings


def get_final_plan(df, capsys) -> str:
    df.collect()
    df.explain()
    return re.split(r"(?m)^\+- == Initial Plan", capsys.readouterr().out)[0]


@pytest.mark.parametrize("name", ["nearest_center", "shard_points"])
def test_points_are_not_shuffled(spark, sample_dir, capsys, name):
    assert "Exchange" not in get_final_plan(reports()[name](spark, sample_dir), capsys)


def test_frequent_items_scan_two_columns_once(spark, sample_dir, capsys):
    plan = get_final_plan(reports()["exact_frequent_items"](spark, sample_dir), capsys)
    assert "ReadSchema: struct<seq:bigint,item:bigint>" in plan
    assert "PushedFilters: [IsNotNull(item)]" in plan
    assert "ReusedExchange" in plan


def test_stream_prefix_filter_is_pushed_down_to_scan(spark, sample_dir, capsys):
    plan = get_final_plan(reports()["stream_prefix"](spark, sample_dir), capsys)
    assert "LessThanOrEqual(batch_id," in plan


def test_top_n_prunes_rows_before_shuffle(spark, capsys):
    top_df = top_n_per_group(
        spark.range(100).selectExpr("id", "id % 2 AS key"), ["key"], "id DESC", 3
    )
    assert re.search("WindowGroupLimit.*Partial", get_final_plan(top_df, capsys))


def test_hot_key_does_not_cause_partition_skew(spark):
    skewed_df = spark.range(0, 60_000, 1, 8).selectExpr("IF(id % 3 = 0, 0, id) AS key")
    no_broadcast = {
        BROADCAST_BYTES.setting: 1 << 20,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(spark, no_broadcast | {"spark.sql.adaptive.enabled": False}):
        lookup = snapshot(spark.range(60_000).selectExpr("id AS key", "-id AS value"))
        assert not lookup.fits_broadcast
        joined_df = lookup_join(skewed_df, lookup, ["key"]).selectExpr(
            "spark_partition_id() AS task", "value"
        )
        partition_sizes = [
            row["count"] for row in joined_df.groupBy("task").count().collect()
        ]
    assert sum(partition_sizes) == 60_000
    assert max(partition_sizes) < 12_000
