"""The car sales star schema: four dimensions, one fact, and their table definitions."""

from pyspark.sql import Column, DataFrame

from starhouse.functions.measures import safe_divide
from starhouse.functions.text import first_token
from starhouse.operators.dimensions import Dimension
from starhouse.sources.warehouse import Table

BRANCH = Dimension("branch", "branch_id", ("branchname",))
DEALER = Dimension("dealer", "dealer_id", ("dealername",))
DATE = Dimension("date", "date_id")
MODEL = Dimension("model", "model_id", ("model_category",))

# In join order. Date and model stay small, so their ids are replaced with numeric surrogate keys before any shuffle.
DIMENSIONS = (DATE, MODEL, DEALER, BRANCH)

BUSINESS_GRAIN = ["branch_id", "dealer_id", "date_id", "model_id"]
GRAIN = ["dim_branch_id", "dim_dealer_id", "dim_date_id", "dim_model_id"]
MEASURES = ["revenue", "units_sold"]
FACT_COLUMNS = [*MEASURES, "revperunit", *GRAIN]
WIDE_COLUMNS = [
    *BUSINESS_GRAIN,
    "branchname",
    "dealername",
    "model_category",
    *MEASURES,
    "revperunit",
]

SILVER_SALES = Table("silver", "silver_sales", by_path=True)
DIMENSION_TABLES = {
    dimension: Table("gold", f"dim_{dimension.name}") for dimension in DIMENSIONS
}
FACT_SALES = Table("gold", "fact_sales")
GOLD_TABLES = (*DIMENSION_TABLES.values(), FACT_SALES)


def model_category() -> Column:
    """Extract the category from a ``model_id`` of the form ``<category>-<rest>``."""
    return first_token("model_id", "-")


def with_unit_price(rows: DataFrame) -> DataFrame:
    """Compute ``revperunit`` from each row's measures. Recompute it after aggregation instead of averaging it."""
    return rows.withColumn("revperunit", safe_divide("revenue", "units_sold"))
