"""Branch history, derived from the sales batches because branches have no change feed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, lag, lead, struct

from starhouse.operators.joins import checkpoint_for_join, filled, lookup
from starhouse.sources.warehouse import Table

HISTORY = Table("silver", "branch_history")


def build_name_history(bronze: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of branch names. Each version is valid from the end of the batch that introduced it.

    Sales are first reduced to one row per branch and batch, so the number of batches bounds each window's size.
    """
    distinct_names = (
        filled(bronze, ["branch_id"])
        .select("branch_id", "batch_no", "branchname")
        .distinct()
    )
    batch_names = distinct_names.groupBy("branch_id", "batch_no").agg(
        F.max("branchname").alias("branchname")
    )
    batch_end_times = bronze.groupBy("batch_no").agg(
        F.max("ingested_at").alias("valid_from")
    )
    branch_window = Window.partitionBy("branch_id").orderBy("batch_no")
    # Wrap in a struct to distinguish a null name in the branch's first batch from having no previous row.
    name_struct = struct("branchname")
    name_changes = batch_names.withColumn(
        "renamed", ~name_struct.eqNullSafe(lag(name_struct).over(branch_window))
    ).where("renamed")
    return (
        lookup(name_changes, checkpoint_for_join(batch_end_times), ["batch_no"])
        .withColumn("valid_to", lead("valid_from").over(branch_window))
        .selectExpr(
            "branch_id",
            "batch_no AS from_batch_no",
            "branchname",
            "valid_from",
            "valid_to",
        )
        .withColumn("is_current", isnull("valid_to"))
    )
