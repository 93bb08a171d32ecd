"""Campaign page layout: nine panels, each a struct built from one or more sections."""

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from dayzero.functions.expressions import Sql, named_columns
from dayzero.operators.joins import union_by_name
from dayzero.operators.nesting import collect_sorted, sortable_struct
from dayzero.products.performance import PRODUCT_KEYS

# Product columns joined onto each sell-through row.
PRODUCT_DETAILS = ("brand", "category", "orders", "avg_price", "discount_pct")


@dataclass(frozen=True)
class Panel:
    """The sections displayed in one panel.

    Attributes:
        main: The section whose columns become the panel's top-level fields.
        objects: Additional sections with one row per campaign, keyed by field name.
        lists: Sections with multiple rows per campaign and their sort keys, keyed by field name.
    """

    main: str | None
    objects: dict[str, str] = field(default_factory=dict)
    lists: dict[str, tuple[str, Sql]] = field(default_factory=dict)

    @property
    def orders(self) -> dict[str, Sql]:
        """The sort key for each of the panel's sections."""
        single_row_sections = filter(None, [self.main, *self.objects.values()])
        return dict.fromkeys(single_row_sections, "0") | dict(self.lists.values())


PANELS = {
    "impact": Panel("impact_kpis"),
    "cannibalization": Panel(
        "cannibalization", lists={"days": ("daily_timeline", "day_index")}
    ),
    "demand_shift": Panel("demand_shift"),
    "post_demand": Panel(
        "post_demand",
        {"stockpiling": "stockpiling_test"},
        {"days": ("post_demand_curve", "day_index")},
    ),
    "retention": Panel(
        "retention_summary",
        lists={
            "segments": ("retention_by_segment", "segment"),
            "lifetime_value": ("buyer_lifetime_value", "segment"),
        },
    ),
    "repeat_purchase": Panel("repeat_purchase"),
    "cross_basket": Panel(
        "cross_basket",
        lists={"top_categories": ("top_companion_categories", "rank_no")},
    ),
    "product_analysis": Panel(
        None, lists={"products": ("product_sell_through", "-gmv, product_id")}
    ),
    "stockout": Panel(
        "stockout_summary",
        {
            "sell_through": "sell_through_coverage",
            "live_stock": "live_stock",
            "discounts": "discount_breakdown",
            "mix": "stockout_mix",
            "opportunity": "stock_opportunity",
        },
        {"cities": ("city_stock", "rank_no")},
    ),
}
SORT_ORDERS = {
    name: sort_key
    for panel in PANELS.values()
    for name, sort_key in panel.orders.items()
}
PAGE_SECTIONS = [*SORT_ORDERS, "product_performance"]


def pages(section: Callable[[str], DataFrame]) -> DataFrame:
    """Build one row per `campaign_id` with a column per panel. `section` loads a section by name."""
    tables = {name: section(name) for name in PAGE_SECTIONS}
    product_details = tables["product_performance"].select(
        *PRODUCT_KEYS, *PRODUCT_DETAILS
    )
    tables["product_sell_through"] = tables["product_sell_through"].join(
        product_details, PRODUCT_KEYS
    )
    columns = {name: df.drop("campaign_id").columns for name, df in tables.items()}

    def build_struct(panel: Panel) -> Sql:
        main_fields = {
            column: f"get({panel.main}, 0).{column}"
            for column in columns.get(panel.main, [])
        }
        fields = main_fields | {
            name: f"get({section_name}, 0)"
            for name, section_name in panel.objects.items()
        }
        fields |= {
            name: section_name for name, (section_name, _) in panel.lists.items()
        }
        return (
            f"struct({', '.join(f'{expr} AS {name}' for name, expr in fields.items())})"
        )

    section_dfs = (
        tables[name].select(
            "campaign_id",
            *named_columns(**{name: sortable_struct(sort_key, columns[name])}),
        )
        for name, sort_key in SORT_ORDERS.items()
    )
    return (
        union_by_name(*section_dfs)
        .groupBy("campaign_id")
        .agg(*named_columns(**{name: collect_sorted(name) for name in SORT_ORDERS}))
        .select(
            "campaign_id",
            *named_columns(
                **{name: build_struct(panel) for name, panel in PANELS.items()}
            ),
        )
    )
