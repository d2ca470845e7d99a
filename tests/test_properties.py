"""Property-based tests comparing SCD Type 1 and Type 2 results with row-by-row Python reference implementations."""

from hypothesis import given, settings
from hypothesis import strategies as st

from starhouse.model import DEALER, DIMENSION_TABLES
from starhouse.operators import history
from starhouse.operators.dimensions import extract_members
from starhouse.plans.dealers import build_scd2_config
from starhouse.plans.star import upsert_dimensions
from starhouse.sources.warehouse import Warehouse
from tests.sales import change, make_changes_df
from tests.support import assert_same_rows

# Every example starts Spark jobs, so use a small number of fairly large examples.
fast_settings = settings(max_examples=6, deadline=None, derandomize=True, database=None)

ids = st.sampled_from([None, "", "D1", "d1", "D1 ", "D2", "D3", "D4"])
names = st.sampled_from([None, "", "Acme", "Bolt"])
change_types = st.sampled_from([None, "insert", "update", "delete"])


def expected_scd2_versions(changes):
    sorted_changes = sorted(changes, key=lambda row: row["change_id"])
    deduplicated_changes = {
        (row["dealer_id"], row["changed_at"]): row
        for row in sorted_changes
        if row["dealer_id"] is not None
    }
    closed_versions, open_versions = [], {}
    for (dealer_id, changed_at), row in sorted(deduplicated_changes.items()):
        is_delete = row["change_type"] == "delete"
        if dealer_id in open_versions and (
            is_delete or open_versions[dealer_id][1] != row["dealername"]
        ):
            valid_from, name = open_versions.pop(dealer_id)
            closed_versions.append((dealer_id, valid_from, changed_at, False, name))
        if not is_delete:
            open_versions.setdefault(dealer_id, (changed_at, row["dealername"]))
    return closed_versions + [
        (dealer_id, valid_from, None, True, name)
        for dealer_id, (valid_from, name) in open_versions.items()
    ]


@fast_settings
@given(
    change_specs=st.lists(
        st.tuples(ids, st.integers(1, 8), change_types, names), min_size=40, max_size=80
    )
)
def test_scd2_versions_match_sequential_replay(spark, change_specs):
    changes = [
        change(
            change_id,
            day,
            dealer_id=dealer_id,
            change_type=change_type,
            dealername=name,
        )
        for change_id, (dealer_id, day, change_type, name) in enumerate(change_specs)
    ]
    actual_df = history.versions(
        make_changes_df(spark, changes + changes[:5]), build_scd2_config("dealername")
    )
    assert_same_rows(actual_df, expected_scd2_versions(changes))


@fast_settings
@given(
    existing_members=st.lists(
        st.tuples(ids, names, st.integers(-3, 2**40)),
        max_size=6,
        unique_by=lambda row: row[2],
    ),
    sales=st.lists(st.tuples(ids, names, st.integers(1, 3)), min_size=8, max_size=20),
)
def test_scd1_upsert_preserves_surrogate_keys_and_assigns_new_keys_above_max(
    spark, existing_members, sales
):
    sorted_sales = sorted(
        sales, key=lambda row: (row[2], row[1] is not None, row[1] or "")
    )
    latest_names = {
        dealer_id: name for dealer_id, name, _ in sorted_sales if dealer_id is not None
    }
    new_dealer_ids = sorted(
        latest_names.keys() - {dealer_id for dealer_id, _, _ in existing_members}
    )
    next_key = max([0, *[key for _, _, key in existing_members]]) + 1
    expected = [
        (dealer_id, latest_names.get(dealer_id, name), key)
        for dealer_id, name, key in existing_members
    ]
    expected += [
        (dealer_id, latest_names[dealer_id], key)
        for key, dealer_id in enumerate(new_dealer_ids, next_key)
    ]

    dimension_df = spark.createDataFrame(
        existing_members, "dealer_id string, dealername string, dim_dealer_id bigint"
    ).coalesce(1)
    sales_df = spark.createDataFrame(
        sales, "dealer_id string, dealername string, batch_no int"
    ).coalesce(2)
    release = Warehouse.temporary(spark).draft()
    release.replace(DIMENSION_TABLES[DEALER], dimension_df)
    upsert_dimensions(
        release, {DEALER: extract_members(sales_df, DEALER, version="batch_no")}
    )
    assert_same_rows(release.read(DIMENSION_TABLES[DEALER]), expected)
