"""Ad hoc analysis that treats any product list and date as a campaign."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dayzero.basket.companions import basket_totals
from dayzero.catalog.geography import campaign_cities
from dayzero.concurrency import map_concurrently
from dayzero.customers.habits import repeat_purchase
from dayzero.functions.expressions import named_columns, cast_decimals_to_double
from dayzero.functions.text import iso_date
from dayzero.operators.joins import join_campaign_sections
from dayzero.operators.nesting import flatten_scalars
from dayzero.plans.dashboard import DASHBOARD
from dayzero.plans.pages import PAGE_SECTIONS, PANELS, pages
from dayzero.program.scorecards import executive_campaigns
from dayzero.settings import DEFAULT_SETTINGS, Settings
from dayzero.sources.schemas import SCHEMAS
from dayzero.sources.stored_table import StoredTable
from dayzero.sources.workspace import fresh_path, scratch, written
from dayzero.study import Study, query


def validate_requests(requests: DataFrame) -> DataFrame:
    """Return each request with its cleaned `products` and `promo_date` and a validation `status`.

    MISSING means no product list or no date; INVALID means no usable ID or an unparseable date.
    Stray characters around a pasted date are ignored.
    """
    status = """
        CASE WHEN coalesce(array_size(product_ids), 0) = 0 OR coalesce(date_text, '') = ''
                  THEN 'MISSING'
             WHEN array_size(products) = 0 OR promo_date IS NULL THEN 'INVALID'
             ELSE 'OK' END
    """
    return (
        requests.select(
            "*", *named_columns(day_text="regexp_replace(date_text, '[^0-9-]', '')")
        )
        .select(
            "*",
            *named_columns(
                products="array_compact(product_ids)", promo_date=iso_date("day_text")
            ),
        )
        .select("request_id", "products", "promo_date", *named_columns(status=status))
    )


@query
def adhoc_campaign_analysis(study: Study) -> DataFrame:
    """Compute campaign KPIs for each analyst request, given as a product list and a date.

    All valid requests are evaluated in one pass, independently of each other and of the campaign
    sheet. A bad request gets its status and null metrics instead of failing the job.
    """
    requests, request_study = _requests_to_campaigns(study)
    metrics = join_campaign_sections(
        basket_totals(request_study),
        executive_campaigns.of(request_study).drop("gmv", "discount"),
        repeat_purchase.of(request_study),
    )
    return (
        requests.drop("promo_date")
        .join(metrics, "campaign_id", "left")
        .select(
            "request_id",
            "status",
            "promo_date",
            "gmv",
            "units",
            "discount",
            "orders",
            "buyers",
            "companion_gmv",
            "multiplier",
            "net_units",
            "verdict",
            "repeat_buyers",
        )
    )


def adhoc_campaign_sections(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish a full dashboard page for each analyst request and return the flattened values.

    The JSON table `answers` gets an object per request: its `request_id`, its `status` and, if that
    is OK, the nine panels of a nationwide campaign with its products and date. The result has a row
    for each non-null scalar in the published table, identified by its JSON Pointer `path`.
    """
    answers = write_answer_pages(Study.open(spark, data_dir, settings), output_dir)
    payload_schema = answers.drop("request_id").schema
    return (
        answers.selectExpr("request_id", "struct(*) AS answer")
        .selectExpr(
            "request_id", f"inline({flatten_scalars('answer', payload_schema)})"
        )
        .filter("number_value IS NOT NULL OR text_value IS NOT NULL")
    )


def write_answer_pages(study: Study, output_dir: str | None = None) -> DataFrame:
    """Publish the `answers` table and return its rows. Stored campaign results are not used."""
    spark = study.spark
    path = f"{output_dir or fresh_path(spark, 'requests')}/answers"
    with scratch(spark, "requests") as temp_dir:
        requests, request_study = _requests_to_campaigns(study)

        def materialize_section(name: str) -> DataFrame:
            return written(
                cast_decimals_to_double(DASHBOARD.sections[name](request_study)),
                f"{temp_dir}/page/{name}",
            )

        DASHBOARD.prepare(request_study, temp_dir)
        sections = dict(
            zip(
                PAGE_SECTIONS,
                map_concurrently(spark, materialize_section, PAGE_SECTIONS),
            )
        )
        answers = requests.join(pages(sections.get), "campaign_id", "left")
        return StoredTable.publish(
            answers.select("request_id", "status", *PANELS), path, "json"
        )


def measure_products(
    spark: SparkSession,
    data_dir: str,
    product_ids: Sequence[int],
    day: date | str,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute the KPIs for a single request that is not in the requests table."""
    study = _build_single_request_study(spark, data_dir, product_ids, day, settings)
    return cast_decimals_to_double(adhoc_campaign_analysis.of(study))


def product_page(
    spark: SparkSession,
    data_dir: str,
    product_ids: Sequence[int],
    day: date | str,
    settings: Settings = DEFAULT_SETTINGS,
) -> dict:
    """Return the `status` and the nine panels for a single request."""
    answers = write_answer_pages(
        _build_single_request_study(spark, data_dir, product_ids, day, settings)
    )
    return answers.drop("request_id").first().asDict(recursive=True)


def _build_single_request_study(
    spark: SparkSession,
    data_dir: str,
    product_ids: Sequence[int],
    day: date | str,
    settings: Settings,
) -> Study:
    request = (1, list(product_ids), str(day))
    requests = spark.createDataFrame([request], SCHEMAS["analysis_requests"])
    tables = Study.open(spark, data_dir, settings).tables
    return Study(tables.replacing(analysis_requests=requests), settings)


def _requests_to_campaigns(study: Study) -> tuple[DataFrame, Study]:
    """Return all requests with a `campaign_id`, and a study of the valid ones as nationwide campaigns."""
    requests = validate_requests(study.tables["analysis_requests"]).select(
        "*", *named_columns(campaign_id="string(request_id)")
    )
    request_study = study.about(
        requests.filter("status = 'OK'").select(
            "*", *named_columns(product_id="explode(products)")
        )
    )
    nationwide = named_columns(scope="'NATIONAL'", cities="CAST(NULL AS ARRAY<STRING>)")
    request_study.provide(
        campaign_cities.of,
        request_study.campaigns.calendar.select("campaign_id", *nationwide),
    )
    return requests, request_study
