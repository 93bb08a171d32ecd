"""Resolve each campaign's cities and their warehouses.

The city filter applies only to stock. Sales are always measured nationwide.
"""

from pyspark.sql import DataFrame

from dayzero.catalog.campaigns import distinct_in_order, first_non_null
from dayzero.functions.expressions import named_columns
from dayzero.functions.text import trim_whitespace
from dayzero.study import Study, query

# Conventions planners use in the city cell: the nationwide keyword, the list separators and an
# optional audience note after a city.
NATIONWIDE = "nacional"
SEPARATORS = "[,·/]"
AUDIENCE_NOTE = "solo pro users"


@query
def campaign_cities(study: Study) -> DataFrame:
    """Resolve each campaign's free-text city cell to warehouse cities.

    `scope` is NATIONAL, CITIES or UNRESOLVED. Unresolved campaigns fall back to nationwide
    measurement and are labelled so that planners can add the missing alias.
    """
    city_tokens = f"IF(is_national, NULL, split(cell, '{SEPARATORS}'))"
    parsed_aliases = (
        study.sheet.groupBy("campaign_id")
        .agg(*named_columns(cell=f"lower({first_non_null('city')})"))
        .select(
            "*",
            *named_columns(
                is_national=f"cell IS NULL OR contains(cell, '{NATIONWIDE}')"
            ),
        )
        .selectExpr("*", f"posexplode_outer({city_tokens}) AS (position, piece)")
        .select(
            "*",
            *named_columns(
                city_alias=trim_whitespace(f"replace(piece, '{AUDIENCE_NOTE}')")
            ),
        )
    )
    return (
        parsed_aliases.join(study.tables["city_aliases"], "city_alias", "left")
        .groupBy("campaign_id")
        .agg(
            *named_columns(
                scope="""
                    CASE WHEN every(is_national) THEN 'NATIONAL'
                         WHEN count(city) > 0 THEN 'CITIES'
                         ELSE 'UNRESOLVED' END
                """,
                cities=f"IF(count(city) > 0, {distinct_in_order('city', 'position')}, NULL)",
            )
        )
    )


def get_latest_versions(versions: DataFrame, *keys: str) -> DataFrame:
    """Return the latest synced version per key, breaking ties by city, then name, ascending.

    Null timestamps and cities sort last. This uses an aggregation, so it also works on streaming
    DataFrames.
    """
    sort_key = """
        struct(
            synced_at IS NULL AS undated,
            TIMESTAMP_NTZ'1970-01-01 00:00:00' - synced_at AS age,
            city IS NULL AS unplaced,
            city, warehouse_name, synced_at
        )
    """
    return (
        versions.groupBy(*keys)
        .agg(*named_columns(newest=f"min({sort_key})"))
        .select(*keys, "newest.warehouse_name", "newest.city", "newest.synced_at")
    )


def active_warehouse_ids(study: Study) -> DataFrame:
    """Return the ids of warehouses with any active version, even if it is not the latest."""
    return study.active_versions().select("warehouse_id").distinct()


@query
def campaign_warehouses(study: Study) -> DataFrame:
    """Return the latest active version of each warehouse whose stock counts for a campaign.

    The version is selected from those in the campaign's cities, so a warehouse that has since moved
    or closed still counts in its former city.
    """
    # Key each version by both its city and the whole country, so that a single equi-join handles
    # both city-level and nationwide campaigns.
    areas = campaign_cities.of(study).selectExpr(
        "campaign_id",
        "explode(coalesce(transform(cities, c -> concat('city:', c)), array('country'))) AS area",
    )
    versions = study.active_versions()
    versions_by_area = versions.selectExpr(
        "*", "explode(array('country', concat('city:', city))) AS area"
    )
    candidates = get_latest_versions(versions_by_area, "area", "warehouse_id").join(
        areas, "area"
    )
    return get_latest_versions(candidates, "campaign_id", "warehouse_id").drop(
        "synced_at"
    )
