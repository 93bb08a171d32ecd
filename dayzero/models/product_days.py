"""Daily product sales table used to fit the baseline models."""

from pyspark.sql import DataFrame

from dayzero.functions.dates import Span
from dayzero.functions.expressions import named_columns, total, totals
from dayzero.sources.workspace import fresh_path, written
from dayzero.study import Study


def product_days(study: Study, span: Span | None = None) -> DataFrame:
    """Aggregate `units` and `lines` (order lines with a product id) by promoted product and day.

    All other products are grouped under a null `product_id`, since the models use them only to
    measure overall daily volume. The result is materialized so that a model scans the order lines
    only once. Pass `span` to filter out days that no campaign needs.
    """
    campaigns = study.campaigns
    promoted = campaigns.products.select(
        "product_id", *named_columns(promoted_id="product_id")
    ).distinct()
    daily_sales = (
        study.sales(span)
        .groupBy("product_id", "day")
        .agg(*named_columns(units=total("units"), lines="count(product_id)"))
        .join(campaigns.lookup(promoted), "product_id", "left")
        .groupBy("promoted_id", "day")
        .agg(*named_columns(**totals("units", "lines")))
        .withColumnRenamed("promoted_id", "product_id")
    )
    return written(daily_sales, fresh_path(study.spark, "product-days"))
