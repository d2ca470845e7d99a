"""Reports and aggregated gold tables.

Sales are always pre-aggregated, so window functions run over days, months or categories, never raw rows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_max,
    array_position,
    coalesce,
    col,
    count_distinct,
    desc,
    explode,
    expr,
    grouping_id,
    isnull,
    lag,
    lead,
    lit,
    min_by,
    months_between,
    quarter,
    rank,
    sequence,
    struct,
    trunc,
    unix_date,
    when,
    year,
)

from starhouse.functions.measures import growth, safe_divide, total
from starhouse.model import DEALER, MEASURES, model_category, with_unit_price
from starhouse.operators.facts import Dimensions, sum_by, summarize
from starhouse.operators.joins import checkpoint_for_join, filled, having_key, lookup
from starhouse.operators.merge import union_all
from starhouse.operators.ordering import (
    WIDE_DECIMAL_TYPE,
    compute_lower_medians,
    with_running_totals,
)
from starhouse.operators.sampling import top_n_per_group
from starhouse.plans.dealers import get_latest_territories
from starhouse.plans.silver import get_latest_versions
from starhouse.sources.scratch import checkpoint
from starhouse.sources.warehouse import Table

CATEGORY_SUMMARY = Table("gold", "category_sales")
SALES_CUBE = Table("gold", "sales_cube")
CALENDAR = Table("gold", "dim_calendar")
REVENUE_BRIDGE = Table("gold", "revenue_bridge")

CLASS_A_PERCENT, CLASS_B_PERCENT = 80, 95
TRAILING_DAYS = 28
OUTLIER_FACTOR, MIN_SALES_FOR_OUTLIERS = 4, 5
QUARTERS = (1, 2, 3, 4)


def aggregate_sales_by(
    fact: DataFrame, dimensions: Dimensions, *columns: str
) -> DataFrame:
    """Aggregate fact row count, revenue, units and revenue per unit by the given dimension columns."""
    return with_unit_price(summarize(fact, dimensions, columns, MEASURES))


def build_calendar(bronze: DataFrame) -> DataFrame:
    """Build the calendar dimension. Date ids are opaque, so each is mapped to its most frequent sale date."""
    non_null_date_count = when(col("sale_date").isNotNull(), col("count"))
    return (
        filled(bronze, ["date_id"])
        .groupBy("date_id", "sale_date")
        .count()
        .groupBy("date_id")
        .agg(
            min_by(
                "sale_date", struct(isnull("sale_date"), -col("count"), "sale_date")
            ).alias("calendar_date"),
            coalesce(
                F.sum(non_null_date_count) - F.max(non_null_date_count), lit(0)
            ).alias("conflicting_rows"),
        )
        .selectExpr(
            "date_id",
            "calendar_date",
            "year(calendar_date) AS calendar_year",
            "quarter(calendar_date) AS calendar_quarter",
            "month(calendar_date) AS calendar_month",
            "weekofyear(calendar_date) AS iso_week",
            "weekday(calendar_date) + 1 AS iso_weekday",
            "conflicting_rows",
        )
    )


def cube(bronze: DataFrame) -> DataFrame:
    """Cube sales by year, category and source system. ``rollup_level`` distinguishes subtotals from actual nulls."""
    group_columns = ["sale_year", "model_category", "source_system"]
    sales = get_latest_versions(
        bronze, "dealer_id", "model_id", "sale_date", "source_system", *MEASURES
    ).withColumns(
        {
            "sale_year": year("sale_date"),
            "model_category": model_category(),
            "sale_count": lit(1),
        }
    )
    # Pre-aggregate by dealer so the cube's 8x row expansion applies to the aggregates instead of individual sales.
    per_dealer = sum_by(sales, [*group_columns, "dealer_id"], ["sale_count", *MEASURES])
    cells = per_dealer.cube(*group_columns).agg(
        grouping_id().cast("int").alias("rollup_level"),
        F.sum("sale_count").alias("sale_count"),
        count_distinct("dealer_id").alias("dealer_count"),
        *[F.sum(measure).alias(measure) for measure in MEASURES],
    )
    return with_unit_price(
        cells.select(
            "rollup_level", *group_columns, "sale_count", "dealer_count", *MEASURES
        )
    )


def get_top_models(
    fact: DataFrame, dimensions: Dimensions, top_n: int = 3
) -> DataFrame:
    """Return each dealer's top ``top_n`` models by revenue."""
    totals = filled(
        summarize(fact, dimensions, ["dealer_id", "model_id"], MEASURES),
        ["dealer_id", "model_id"],
    )
    totals = totals.withColumns(
        {measure: coalesce(measure, lit(0)) for measure in MEASURES}
    )
    top_models = top_n_per_group(
        totals, ["dealer_id"], [desc("revenue"), "model_id"], top_n, "model_rank"
    )
    return top_models.select("dealer_id", "model_rank", "model_id", *MEASURES)


def classify_dealers_abc(fact: DataFrame, dealers: DataFrame) -> DataFrame:
    """Classify dealers by descending revenue: A covers the first 80% of the total, B the next 15% and C the rest."""
    dealer_revenue = summarize(fact, {DEALER: dealers}, ["dealer_id"], ["revenue"])
    eligible = checkpoint(
        dealer_revenue.where("dealer_id IS NOT NULL AND revenue > 0").select(
            "dealer_id", "revenue"
        )
    )
    ranked = with_running_totals(
        eligible,
        [desc("revenue"), "dealer_id"],
        revenue_rank=lit(1),
        reached=col("revenue"),
    )
    # Compare as decimals so that a dealer exactly on a class boundary is classified correctly.
    preceding_x100 = (col("reached") - col("revenue")) * 100
    grand_total = col("whole")
    abc_class = (
        when(preceding_x100 < grand_total * CLASS_A_PERCENT, "A")
        .when(preceding_x100 < grand_total * CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    return ranked.withColumn(
        "whole", eligible.agg(F.sum(col("revenue").cast(WIDE_DECIMAL_TYPE))).scalar()
    ).select(
        "dealer_id",
        "revenue",
        col("revenue_rank").cast("bigint"),
        safe_divide(col("reached").cast("double"), "whole").alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def compute_monthly_growth(bronze: DataFrame) -> DataFrame:
    """Compute monthly revenue per category with month-over-month and year-over-year growth, zero-filling gaps."""
    sales = filled(
        get_latest_versions(bronze, "model_id", "sale_date", "revenue"),
        ["model_id", "sale_date"],
    )
    monthly = sales.groupBy(
        model_category().alias("model_category"),
        trunc("sale_date", "month").alias("sale_month"),
    )
    month_window = Window.partitionBy("model_category").orderBy("sale_month")
    next_month_with_sales = lead("sale_month").over(month_window)
    months_to_next = coalesce(
        months_between(next_month_with_sales, "sale_month").cast("int"), lit(1)
    )
    gap_filled = (
        monthly.agg(total("revenue").alias("revenue"))
        .withColumn("months", months_to_next)
        .withColumn("step", explode(sequence(lit(0), col("months") - 1)))
        .withColumns(
            {
                "sale_month": add_months("sale_month", "step"),
                "revenue": expr("if(step = 0, revenue, 0)"),
            }
        )
        .drop("months", "step")
    )
    return gap_filled.withColumns(
        {
            "month_growth": growth(
                col("revenue"), lag("revenue", 1).over(month_window)
            ),
            "year_growth": growth(
                col("revenue"), lag("revenue", 12).over(month_window)
            ),
        }
    )


def compute_running_revenue(bronze: DataFrame) -> DataFrame:
    """Compute each dealer's daily, trailing 28-day and year-to-date revenue for each day with sales."""
    sales = filled(
        get_latest_versions(bronze, "dealer_id", "sale_date", "revenue"),
        ["dealer_id", "sale_date"],
    )
    daily = sales.groupBy("dealer_id", "sale_date").agg(
        total("revenue").alias("revenue")
    )
    trailing_window = (
        Window.partitionBy("dealer_id")
        .orderBy(unix_date("sale_date"))
        .rangeBetween(1 - TRAILING_DAYS, 0)
    )
    ytd_window = Window.partitionBy("dealer_id", year("sale_date")).orderBy("sale_date")
    return daily.withColumn(
        "revenue_28d", F.sum("revenue").over(trailing_window)
    ).withColumn("revenue_ytd", F.sum("revenue").over(ytd_window))


def pivot_units_by_quarter(bronze: DataFrame) -> DataFrame:
    """Pivot units sold per branch and year into one column per quarter. Quarters without sales are null."""
    sales = filled(
        get_latest_versions(bronze, "branch_id", "sale_date", "units_sold"),
        ["sale_date"],
    )
    units = coalesce("units_sold", lit(0))
    quarter_aggs = [
        F.sum(when(quarter("sale_date") == n, units)).alias(f"q{n}_units")
        for n in QUARTERS
    ]
    grouped = sales.groupBy("branch_id", year("sale_date").alias("sale_year"))
    quarter_units = array(*[f"q{n}_units" for n in QUARTERS])
    best_quarter = array_position(quarter_units, array_max(quarter_units)).cast("int")
    return grouped.agg(
        *quarter_aggs, total("units_sold").alias("year_units")
    ).withColumn("best_quarter", best_quarter)


def compute_market_share(bronze: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute each category's share and rank of units sold per territory and year."""
    sales = get_latest_versions(
        bronze, "dealer_id", "model_id", "sale_date", "units_sold"
    )
    sales = filled(sales, ["model_id", "sale_date"]).where("units_sold > 0")
    sales = sales.withColumns(
        {"sale_year": year("sale_date"), "model_category": model_category()}
    )
    with_territory = lookup(sales, get_latest_territories(changes), ["dealer_id"])
    market_window = Window.partitionBy("territory", "sale_year")
    return sum_by(
        with_territory, ["territory", "sale_year", "model_category"], ["units_sold"]
    ).withColumns(
        {
            "unit_share": safe_divide(
                "units_sold", F.sum("units_sold").over(market_window)
            ),
            "share_rank": rank().over(market_window.orderBy(desc("units_sold"))),
        }
    )


def revenue_bridge(bronze: DataFrame) -> DataFrame:
    """Decompose each model's year-over-year revenue change into four additive effects, in whole cents.

    *Volume* is the change had its units grown at the category's rate, *mix* is the additional change from its own
    unit growth, and *price* is the residual. A model sold in only one of the two years counts toward *range*.
    Products are computed exactly and results are truncated toward zero. An effect that overflows a bigint, which
    requires unrealistic unit counts, is null.
    """
    sales = filled(
        get_latest_versions(bronze, "model_id", "sale_date", *MEASURES),
        ["model_id", "sale_date", "revenue"],
    )
    sales = sales.where("units_sold > 0").withColumn("sale_year", year("sale_date"))
    yearly = checkpoint(sum_by(sales, ["sale_year", "model_id"], MEASURES))
    yearly = yearly.withColumn("model_category", model_category())
    keys = ["sale_year", "model_id", "model_category"]
    measures = ["prior_revenue", "prior_units", *MEASURES]
    prior = yearly.withColumn("sale_year", col("sale_year") + 1).withColumnsRenamed(
        dict(zip(MEASURES, measures))
    )
    comparable_years = yearly.select("sale_year").intersect(prior.select("sale_year"))
    year_pairs = having_key(
        sum_by(union_all([yearly, prior]), keys, measures),
        comparable_years,
        ["sale_year"],
    ).fillna(0, measures)
    category_totals = year_pairs.groupBy("sale_year", "model_category").agg(
        F.sum("prior_units").alias("prior_market"), F.sum("units_sold").alias("market")
    )

    def build_revenue_delta_sql(before: str, after: str) -> str:
        product = f"(CAST(prior_revenue AS {WIDE_DECIMAL_TYPE}) * ({after} - {before}))"
        return (
            f"if(continued, try_divide({product} - {product} % {before}, {before}), 0)"
        )

    effects = {
        "volume_effect": "by_market",
        "mix_effect": "by_units - by_market",
        "price_effect": "if(continued, change - by_units, 0)",
        "range_effect": "if(continued, 0, change)",
    }
    with_deltas = lookup(
        year_pairs, category_totals, ["sale_year", "model_category"]
    ).selectExpr(
        "*",
        "prior_units > 0 AND units_sold > 0 AS continued",
        f"CAST(revenue AS {WIDE_DECIMAL_TYPE}) - prior_revenue AS change",
        f"{build_revenue_delta_sql('prior_market', 'market')} AS by_market",
        f"{build_revenue_delta_sql('prior_units', 'units_sold')} AS by_units",
    )
    effect_exprs = [
        f"try_cast({effect} AS BIGINT) AS {name}" for name, effect in effects.items()
    ]
    return with_deltas.selectExpr(*keys, *measures, *effect_exprs)


def find_price_outliers(bronze: DataFrame) -> DataFrame:
    """Return sales whose unit price is over four times, or under a quarter of, their model's exact median."""
    sales = filled(
        get_latest_versions(bronze, "model_id", *MEASURES), ["model_id"]
    ).where("revenue > 0 AND units_sold > 0")
    prices = checkpoint(
        with_unit_price(sales).select("sale_id", "model_id", "revperunit")
    )
    medians = compute_lower_medians(prices, ["model_id"], "revperunit").where(
        col("row_count") >= MIN_SALES_FOR_OUTLIERS
    )
    price = col("revperunit")
    median = col("median")
    direction = when(price > median * OUTLIER_FACTOR, "high").when(
        price < median / OUTLIER_FACTOR, "low"
    )
    with_median = lookup(prices, checkpoint_for_join(medians), ["model_id"])
    flagged = with_median.select(
        *prices.columns, median.alias("median_revperunit"), direction.alias("direction")
    )
    return filled(flagged, ["direction"])
