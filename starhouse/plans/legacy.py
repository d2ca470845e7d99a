"""Sales from the legacy system, which exports every field as a string and often omits the dealer id."""

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, struct
from pyspark.sql.types import StructType

from starhouse.functions.parsing import parse_cents, parse_date, parse_integer
from starhouse.functions.text import ascii_upper, is_missing, normalise_name
from starhouse.operators.conform import FieldRule, conform_to_schema
from starhouse.operators.fuzzy import find_fuzzy_matches
from starhouse.operators.joins import filled, lookup
from starhouse.session import ensure_parallelism
from starhouse.sources.scratch import checkpoint
from starhouse.sources.warehouse import Table, Warehouse

CONFORMED_SALES = Table("silver", "legacy_sales")

SALE_ENTITY = (
    "legacy_row_id bigint, branch_id string, dealer_id string, model_id string, dealername string, sale_date date,"
    " revenue bigint, units_sold bigint"
)
DATE_LAYOUTS = ("yyyy-MM-dd", "dd/MM/yyyy")
SALE_MAPPING = {
    "branch_id": FieldRule("outlet_code", ascii_upper),
    "dealer_id": FieldRule("dealer_id", ascii_upper),
    "dealername": FieldRule("dealername", default="Unknown"),
    "sale_date": FieldRule(
        "sold_on", partial(parse_date, layouts=DATE_LAYOUTS, earliest=date(1900, 1, 1))
    ),
    "revenue": FieldRule("amount", parse_cents),
    "units_sold": FieldRule("quantity", partial(parse_integer, max_digits=9)),
}


def load_conformed(
    warehouse: Warehouse,
    legacy: DataFrame,
    schema: str = SALE_ENTITY,
    mapping: Mapping[str, FieldRule] = SALE_MAPPING,
) -> None:
    """Conform legacy rows to the common sales schema and write them to silver."""
    with warehouse.release() as release:
        release.replace(
            CONFORMED_SALES,
            conform_to_schema(
                ensure_parallelism(legacy), StructType.fromDDL(schema), mapping
            ),
        )


def match_dealers(legacy: DataFrame, dealers: DataFrame) -> DataFrame:
    """For each sale without a dealer id, return the closest name match within two edits and the candidate count.

    Matching runs on distinct names, so its cost does not depend on how often a name occurs on either side.
    """
    normalised_name = normalise_name("dealername")
    unmatched_sales = checkpoint(
        legacy.where(is_missing("dealer_id")).select(
            "legacy_row_id", normalised_name.alias("probe")
        )
    )
    dealer_names = checkpoint(
        ensure_parallelism(dealers)
        .select("dealer_id", normalised_name.alias("known"))
        .distinct()
    )
    valid_names = filled(dealer_names, ["dealer_id", "known"])
    matches = find_fuzzy_matches(
        unmatched_sales.select("probe"), valid_names.select("known")
    )

    # Dealers with a single name are grouped by that name. A dealer with several names gets its own group, so it
    # is counted once even if more than one of its names matches.
    name_counts = (
        valid_names.groupBy("dealer_id")
        .agg(count("*").alias("names"))
        .where("names > 1")
    )
    group_key = expr(
        "struct(names IS NULL, if(names IS NULL, known, dealer_id)) AS party"
    )
    dealer_groups = (
        lookup(valid_names, name_counts, ["dealer_id"])
        .groupBy("known", group_key)
        .agg(F.min("dealer_id").alias("dealer_id"), count("*").alias("dealers"))
    )
    best_matches = (
        matches.join(dealer_groups, "known")
        .groupBy("probe", "party")
        .agg(
            F.min(struct("distance", "dealer_id")).alias("nearest"),
            F.max("dealers").alias("dealers"),
        )
        .groupBy("probe")
        .agg(F.min("nearest").alias("nearest"), F.sum("dealers").alias("dealers"))
    )
    return lookup(unmatched_sales, best_matches, ["probe"]).selectExpr(
        "legacy_row_id",
        "nearest.dealer_id AS matched_dealer_id",
        "nearest.distance AS edit_distance",
        "coalesce(dealers, 0) AS candidate_count",
    )
