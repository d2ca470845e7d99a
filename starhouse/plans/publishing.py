"""Publish data to downstream consumers as catalog tables, a flat CSV export and common-model entities."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, count, expr, lit

from starhouse.model import BRANCH, DEALER, MODEL, WIDE_COLUMNS
from starhouse.operators import history
from starhouse.operators.dimensions import extract_members
from starhouse.operators.facts import Dimensions, with_dimension_attributes
from starhouse.operators.merge import union_all
from starhouse.plans import dealers
from starhouse.plans.silver import enrich, get_latest_versions
from starhouse.session import run_concurrently
from starhouse.sources import common_model, csv_files, editions
from starhouse.sources.common_model import Attribute, Entity
from starhouse.sources.warehouse import Table, Warehouse

WIDE_SCHEMA = (
    "branch_id string, dealer_id string, date_id string, model_id string, branchname string, dealername string,"
    " model_category string, revenue bigint, units_sold bigint, revperunit double"
)

SALE_ENTITY = Entity(
    "Sale",
    "A car sale, return or deposit, in its latest version.",
    (
        Attribute("saleId", "Int64", "sale_id", "The source's number of the sale."),
        Attribute(
            "branchId",
            "String",
            "branch_id",
            "The branch that sold.",
            refers_to="Branch",
        ),
        Attribute(
            "dealerId",
            "String",
            "dealer_id",
            "The dealer that sold.",
            refers_to="Dealer",
        ),
        Attribute(
            "productId",
            "String",
            "model_id",
            "The car model sold.",
            refers_to="Product",
        ),
        Attribute("saleDate", "Date", "sale_date", "The day of the sale."),
        Attribute(
            "channel", "String", "source_system", "The system that recorded the sale."
        ),
        Attribute(
            "amountCents",
            "Int64",
            "revenue",
            "Revenue in cents; negative for a return.",
        ),
        Attribute("quantity", "Int64", "units_sold", "Units sold; 0 for a deposit."),
        Attribute(
            "unitPriceCents", "Double", "revperunit", "Revenue per unit in cents."
        ),
        Attribute("modifiedOn", "DateTime", "ingested_at", "When this version landed."),
    ),
)
BRANCH_ENTITY = Entity(
    "Branch",
    "A place of sale.",
    (
        Attribute("branchId", "String", "branch_id", "The source's id of the branch."),
        Attribute(
            "name",
            "String",
            "branchname",
            "The name in the latest load that shows the branch.",
        ),
    ),
)
PRODUCT_ENTITY = Entity(
    "Product",
    "A car model.",
    (
        Attribute("productId", "String", "model_id", "The source's id of the model."),
        Attribute("category", "String", "model_category", "The model's category."),
    ),
)
DEALER_ENTITY = Entity(
    "Dealer",
    "A dealer that the master feed or any sale names.",
    (
        Attribute("dealerId", "String", "dealer_id", "The source's id of the dealer."),
        Attribute(
            "name",
            "String",
            "dealername",
            "The master's name, or else the latest on a sale.",
        ),
        Attribute("territory", "String", "territory", "The latest sales territory."),
        Attribute(
            "parentDealerId",
            "String",
            "parent_dealer_id",
            "The owner, as the master states it.",
        ),
        Attribute(
            "status",
            "String",
            "status",
            "active, deleted, or unregistered if only sales name it.",
        ),
        Attribute(
            "modifiedOn",
            "DateTime",
            "changed_at",
            "When the latest change took effect.",
        ),
    ),
)
DEALER_VERSION_ENTITY = Entity(
    "DealerVersion",
    "A dealer's name and territory during a span of time.",
    (
        Attribute(
            "dealerVersionId",
            "String",
            "concat(dealer_id, '@', valid_from)",
            "The dealer and the start.",
        ),
        Attribute(
            "dealerId",
            "String",
            "dealer_id",
            "The dealer described.",
            refers_to="Dealer",
        ),
        Attribute("name", "String", "dealername", "The name during the span."),
        Attribute("territory", "String", "territory", "The territory during the span."),
        Attribute(
            "validFrom", "DateTime", "valid_from", "The start of the span, inclusive."
        ),
        Attribute(
            "validTo",
            "DateTime",
            "valid_to",
            "The end of the span, exclusive; null while it lasts.",
        ),
        Attribute(
            "isCurrent", "Boolean", "is_current", "Whether the span still lasts."
        ),
    ),
)


def publish(warehouse: Warehouse, tables: Mapping[Table, DataFrame]) -> None:
    """Overwrite tables in a single release. Each has its own directory and is registered in its layer's schema."""
    with warehouse.release() as release:
        run_concurrently(
            warehouse.spark,
            [partial(release.replace, table, df) for table, df in tables.items()],
        )


def list_catalog_tables(warehouse: Warehouse, layers: Sequence[str]) -> DataFrame:
    """List the catalog tables in the given layers, reading each by name to get its row and column counts."""
    spark = warehouse.spark

    def get_table_stats(table: Table) -> DataFrame:
        df = warehouse.read(table)
        metadata = {
            "layer_name": table.layer,
            "table_name": table.name,
            "column_count": len(df.columns),
        }
        return df.agg(
            *[lit(value).alias(name) for name, value in metadata.items()],
            count("*").alias("row_count"),
        )

    return union_all(
        get_table_stats(Table(layer, catalog_table.name))
        for layer in layers
        for catalog_table in spark.catalog.listTables(warehouse.schema_prefix + layer)
        if not catalog_table.isTemporary
    )


def export_wide(fact: DataFrame, dimensions: Dimensions, root: str) -> None:
    """Export the denormalized star schema as CSV, one row per fact row, replacing the previous export in ``root``."""
    with editions.new_edition(fact.sparkSession, root) as output_dir:
        csv_files.write_export(
            with_dimension_attributes(fact, dimensions).select(WIDE_COLUMNS), output_dir
        )


def export_common_model(
    bronze: DataFrame, changes: DataFrame, root: str, name: str = "Sales"
) -> None:
    """Export sales and the entities they reference. Primary keys are unique and every sale foreign key resolves."""
    spark = bronze.sparkSession
    silver = enrich(bronze)
    master_dealers = dealers.get_latest_changes(
        changes, [*dealers.MASTER_COLUMNS, "change_type"]
    )
    sales_dealers = extract_members(
        silver, DEALER, version="batch_no"
    ).withColumnRenamed("dealername", "name_on_sales")
    status = expr(
        f"if(change_id IS NULL, 'unregistered', if({dealers.IS_DELETE}, 'deleted', 'active'))"
    )
    entities = {
        SALE_ENTITY: enrich(
            get_latest_versions(
                bronze,
                *bronze.drop("sale_id", "batch_no", "branchname", "dealername").columns,
            )
        ),
        BRANCH_ENTITY: extract_members(silver, BRANCH, version="batch_no"),
        PRODUCT_ENTITY: extract_members(silver, MODEL),
        DEALER_ENTITY: master_dealers.join(
            sales_dealers, "dealer_id", "full"
        ).withColumns(
            {"dealername": coalesce("dealername", "name_on_sales"), "status": status}
        ),
        DEALER_VERSION_ENTITY: history.versions(
            changes, dealers.build_scd2_config("dealername", "territory")
        ),
    }
    with editions.new_edition(spark, root) as output_dir:
        common_model.write_folder(spark, output_dir, name, entities)
