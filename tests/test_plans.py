"""Tests for the physical plan properties needed to scale to large inputs."""

import re

import pytest

from starhouse.operators.fuzzy import find_fuzzy_matches
from starhouse.plans.loading import filter_batch
from starhouse.queries import audits, dealers, reports, silver, steps
from starhouse.queries.inputs import bronze_sales
from starhouse.streaming.sales import deduplicate_micro_batch
from tests.support import executed_plan


@pytest.fixture
def data_dir(data_root):
    return str(data_root / "sf0.001")


def test_filters_are_pushed_down_to_scan(spark, data_dir):
    assert "PushedFilters: [IsNull(dealername)]" in executed_plan(
        silver.silver_unnamed_dealers(spark, data_dir)
    )
    assert "EqualTo(batch_no,2)" in executed_plan(
        filter_batch(bronze_sales(spark, data_dir), 2)
    )


def test_dimension_lookup_prunes_unused_columns(spark, data_dir):
    plan = executed_plan(steps.lookup_keys(spark, data_dir))
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan)) == {
        "dealer_id:string,dealername:string,batch_no:int",
        "dealer_id:string,dim_dealer_id:bigint",
    }


def test_join_to_missing_dimension_is_optimised_away(spark, data_dir):
    assert "Join" not in executed_plan(steps.empty_like(spark, data_dir))


def test_small_dimensions_are_broadcast(spark, data_dir):
    assert (
        executed_plan(steps.star_join(spark, data_dir)).count("BroadcastHashJoin") == 4
    )


def test_large_dimensions_are_not_broadcast(spark, data_dir, at_scale):
    assert "Broadcast" not in executed_plan(steps.star_join(spark, data_dir))


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (steps.silver_sales, 0),
        (dealers.scd2_history, 1),
        (dealers.dealer_history_audit, 1),
        (audits.bronze_column_profile, 2),
    ],
    ids=lambda value: getattr(value, "__name__", value),
)
def test_number_of_shuffles(spark, data_dir, query, shuffles):
    assert (
        len(re.findall(r"\bExchange ", executed_plan(query(spark, data_dir))))
        == shuffles
    )


@pytest.mark.parametrize(
    "query",
    [
        steps.assign_surrogate_keys,
        audits.surrogate_keys_repeatable,
        reports.unit_price_outliers,
        reports.top_models_per_dealer,
    ],
    ids=lambda query: query.__name__,
)
def test_ordered_queries_avoid_single_partition_execution(
    spark, data_dir, at_scale, query
):
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop|Python",
        executed_plan(query(spark, data_dir)),
    )


def test_stratified_sample_applies_group_limit_before_shuffle(spark, data_dir):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        executed_plan(audits.audit_sample(spark, data_dir)),
    )


def test_micro_batch_is_partially_deduplicated_before_single_shuffle(spark, data_dir):
    sales_df = bronze_sales(spark, data_dir)
    _, pre_shuffle_plan = executed_plan(
        deduplicate_micro_batch(filter_batch(sales_df, 2), seen=sales_df)
    ).split("Exchange ")
    assert "partial_max_by" in pre_shuffle_plan
    assert (
        pre_shuffle_plan.count("EqualTo(batch_no,2)") == 2
    ), "the memory of other batches was read too"


def test_fuzzy_match_does_not_broadcast_exploded_blocking_keys(spark, data_dir):
    names_df = bronze_sales(spark, data_dir).select("dealername")
    assert "Broadcast" not in executed_plan(find_fuzzy_matches(names_df, names_df))
