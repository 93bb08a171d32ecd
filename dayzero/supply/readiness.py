"""Stock readiness for planned campaigns."""

from pyspark.sql import DataFrame

from dayzero.catalog.geography import campaign_warehouses
from dayzero.functions.arithmetic import pct
from dayzero.functions.dates import NeededDays, Span, date_literal
from dayzero.functions.expressions import named_columns, total
from dayzero.operators.joins import union_by_name
from dayzero.study import Study, query
from dayzero.supply.stock import AVAILABLE_UNITS, get_active_lots

SALES_VELOCITY_DAYS = Span(-28, -1)


@query
def planned_stock_readiness(study: Study) -> DataFrame:
    """Compute how much current demand is covered by available stock for each planned campaign.

    The other supply analyses measure shortages after the fact; this one detects them in time to
    restock. In the output columns, a shelf is a product in one of the campaign's warehouses. It is
    selling if it sold units in the 28 days before the as-of date, and empty if no available units
    remain unexpired through the promo day. `covered_pct` is the share of units sold that came from
    pairs with available stock. `cover_days` is how long the available units would last at that
    sales velocity, or null if there were no sales.
    """
    study_with_planned = study.with_planned
    planned_campaigns = study.about(
        study_with_planned.sheet.filter(f"NOT {study.has_taken_place}")
    ).campaigns
    as_of_date = study.settings.as_of
    sales_df = study.sales().filter(
        NeededDays([as_of_date], SALES_VELOCITY_DAYS).on_date("created_date")
    )
    unexpired_condition = "coalesce(expiry_day > promo_date, true)"
    sales_and_stock_df = (
        planned_campaigns.narrow(union_by_name(sales_df, get_active_lots(study)))
        .groupBy(
            "warehouse_id",
            "product_id",
            *named_columns(expiry_day="date(expiration_at)"),
        )
        .agg(*named_columns(sold=total("units"), live=AVAILABLE_UNITS))
        .join(planned_campaigns.lookup(planned_campaigns.products), "product_id")
        .groupBy("campaign_id", "warehouse_id", "product_id")
        .agg(
            *named_columns(
                sold="greatest(sum(sold), 0)",
                live=f"greatest({total('live', unexpired_condition)}, 0)",
            )
        )
        .join(
            campaign_warehouses.of(study_with_planned), ["campaign_id", "warehouse_id"]
        )
    )
    return planned_campaigns.summarise(
        sales_and_stock_df,
        days_ahead=f"datediff(max(promo_date), {date_literal(as_of_date)})",
        selling_shelves="count_if(sold > 0)",
        empty_selling_shelves="count_if(sold > 0 AND live = 0)",
        recent_units=total("sold"),
        live_units=total("live"),
        covered_pct=pct(total("sold", "live > 0"), total("sold")),
        cover_days=f"try_divide({len(SALES_VELOCITY_DAYS)} * sum(live), sum(sold))",
    )
