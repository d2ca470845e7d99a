"""DuckDB SQL fragments shared across queries."""

from starhouse.model import DIMENSIONS

CATEGORY = "CASE WHEN model_id IS NOT NULL THEN split_part(model_id, '-', 1) END"
UNIT_PRICE = "revenue / nullif(units_sold, 0)"
MEASURE_SUMS = "sum(revenue)::BIGINT AS revenue, sum(units_sold)::BIGINT AS units_sold"
COALESCED_MEASURE_SUMS = "coalesce(sum(revenue), 0)::BIGINT AS revenue, coalesce(sum(units_sold), 0)::BIGINT AS units_sold"
BUSINESS_KEY_COLUMNS = "branch_id, dealer_id, date_id, model_id"
SURROGATE_KEY_COLUMNS = "dim_branch_id, dim_dealer_id, dim_date_id, dim_model_id"
NORMALISED_NAME = """nullif(trim(regexp_replace(
    translate(dealername, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ' +', ' ', 'g'), ' '), '')"""

SILVER = f"(SELECT *, {CATEGORY} AS model_category, {UNIT_PRICE} AS revperunit FROM bronze_sales)"
LATEST_SALES = f"(SELECT * FROM {SILVER} QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY batch_no DESC) = 1)"
LATEST_DEALER_CHANGES = """(
    SELECT * FROM dealer_changes WHERE dealer_id IS NOT NULL AND changed_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dealer_id ORDER BY changed_at DESC, change_id DESC) = 1)"""


def for_each_dimension(template: str, separator: str = " UNION ALL ") -> str:
    """Render SQL per dimension, substituting ``{name}``, ``{key}``, ``{attribute}`` and ``{surrogate_key}``."""
    return separator.join(
        template.format(
            name=dimension.name,
            key=dimension.key,
            attribute=(*dimension.attributes, "NULL::VARCHAR")[0],
            surrogate_key=dimension.surrogate_key,
        )
        for dimension in DIMENSIONS
    )


def dimension_members_sql(sales: str) -> str:
    """Build SQL that selects each non-null business key with the maximum attribute value from its latest batch."""
    members_sql = for_each_dimension(
        "SELECT '{name}' AS dimension_name, {key} AS business_key, {attribute} AS attribute, batch_no FROM sales"
    )
    return f"""(
        WITH sales AS (SELECT * FROM {sales})
        SELECT dimension_name, business_key, attribute FROM ({members_sql}) WHERE business_key IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY dimension_name, business_key ORDER BY batch_no DESC, attribute DESC NULLS LAST) = 1)"""


def latest_measures_sql(sales: str, grain: str) -> str:
    """Build SQL that groups by ``grain`` and sums the measures from each group's latest batch."""
    return f"""(
        SELECT *, {UNIT_PRICE} AS revperunit FROM (
            SELECT {grain}, {MEASURE_SUMS}
            FROM (SELECT * FROM {sales} QUALIFY batch_no = max(batch_no) OVER (PARTITION BY {grain}))
            GROUP BY {grain}))"""


def with_stored_keys(sales: str) -> str:
    """Build SQL that joins sales to the lowest stored surrogate key for each business key."""
    joins = for_each_dimension(
        "LEFT JOIN (SELECT {key}, min({surrogate_key}) AS {surrogate_key} FROM stored_dim_{name} GROUP BY 1)"
        " USING ({key})",
        separator=" ",
    )
    return f"(SELECT * FROM {sales} {joins})"


def denormalised_star_sql(sales: str) -> str:
    """Build SQL for the denormalised rows of a star schema loaded only from ``sales``, without surrogate keys."""
    return f"""
        WITH members AS {dimension_members_sql(sales)}
        SELECT {BUSINESS_KEY_COLUMNS}, b.attribute AS branchname, d.attribute AS dealername, {CATEGORY} AS model_category,
               revenue, units_sold, revperunit
        FROM {latest_measures_sql(sales, BUSINESS_KEY_COLUMNS)}
        LEFT JOIN members b ON b.dimension_name = 'branch' AND b.business_key = branch_id
        LEFT JOIN members d ON d.dimension_name = 'dealer' AND d.business_key = dealer_id"""


def scd2_history_sql(changes: str, attributes: str, entity: str = "dealer_id") -> str:
    """Build SQL that derives SCD Type 2 history from dealer changes."""
    return f"""(
        SELECT {entity}, valid_from, valid_to, valid_to IS NULL AS is_current, {attributes} FROM (
            SELECT *, changed_at AS valid_from,
                   lead(changed_at) OVER (PARTITION BY {entity} ORDER BY changed_at) AS valid_to
            FROM (
                SELECT * FROM (
                    SELECT *, change_type IS NOT DISTINCT FROM 'delete' AS deleted
                    FROM {changes} WHERE dealer_id IS NOT NULL AND changed_at IS NOT NULL
                    QUALIFY row_number() OVER (PARTITION BY {entity}, changed_at ORDER BY change_id DESC) = 1)
                WINDOW in_order AS (PARTITION BY {entity} ORDER BY changed_at)
                QUALIFY deleted OR lag(deleted, 1, true) OVER in_order
                     OR [{attributes}] IS DISTINCT FROM lag([{attributes}]) OVER in_order))
        WHERE NOT deleted)"""


STORED_MEMBERS = "({})".format(
    for_each_dimension(
        "SELECT '{name}' AS dimension_name, {key} AS business_key, {attribute} AS attribute,"
        " {surrogate_key} AS surrogate_key FROM stored_dim_{name}"
    )
)
STORED_FACT_KEYS = "({})".format(
    for_each_dimension(
        "SELECT '{name}' AS dimension_name, {surrogate_key} AS surrogate_key, revenue FROM stored_fact_sales"
    )
)
STORED_DENORMALISED_FACT = "(SELECT * FROM stored_fact_sales {})".format(
    for_each_dimension(
        "LEFT JOIN stored_dim_{name} USING ({surrogate_key})", separator=" "
    )
)
