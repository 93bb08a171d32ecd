"""Generate the program's executive verdict text."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from dayzero.functions.arithmetic import pct
from dayzero.functions.expressions import (
    Sql,
    mean,
    named_columns,
    value_if,
    total,
    totals,
    cast_decimals_to_double,
)
from dayzero.program import rollups
from dayzero.program.scorecards import executive_campaigns
from dayzero.settings import DEFAULT_SETTINGS, Settings
from dayzero.study import Study

LanguageModel = Callable[[str], str]

PROMPT_INSTRUCTIONS = (
    "Write the executive verdict on a program of one-day promotions in at most 300 words. Say "
    "whether it adds demand or only moves it, weigh the evidence on both sides, name the risk of "
    "carrying on unchanged and give three recommendations. Use no figures but these:"
)

SCOPE_TEMPLATE = "%d campaigns sold $%,.0f for $%,.0f of discount."
# Maps each sentence template to the metric columns that fill its placeholders.
FACT_TEMPLATES = {
    SCOPE_TEMPLATE: "campaigns, gmv, discount",
    "Each unit of discount came with %.1f of sales.": "roi",
    "The average promo day sold %.1f times as much as a normal day.": "avg_multiplier",
    "%.0f%% of the campaigns added units over 61 days.": "net_positive_pct",
    "%d generated demand, %d only moved it and %d destroyed it.": ", ".join(
        rollups.VERDICT_COUNTS
    ),
    "Net sales changed by $%,.0f, and later dips cost $%,.0f.": "net_gmv, post_dip",
    "The best return came from %s and the worst from %s.": "best_campaign, worst_campaign",
}
# (condition, template, metric): listed under "For" if the condition is true, "Against" if false.
FINDING_RULES = [
    ("roi >= 1", "Each unit of discount came with %.1f of sales.", "roi"),
    (
        "avg_multiplier > 1",
        "Promo days sold %.1f times a normal day.",
        "avg_multiplier",
    ),
    ("generation_count > 0", "%d campaigns generated demand.", "generation_count"),
    ("destruction_count = 0", "%d campaigns destroyed demand.", "destruction_count"),
    ("neutral_count = 0", "%d campaigns only moved demand.", "neutral_count"),
    (
        "net_gmv > discount",
        "Net sales less the discount came to $%,.0f.",
        "net_gmv - discount",
    ),
    ("post_dip <= 0", "Later dips cost $%,.0f.", "post_dip"),
]
# These rules map a condition on the metrics to a sentence. The first matching rule is used.
RISK = {
    "discount > net_gmv": "The program will go on costing more than the sales that it adds.",
    "post_dip_pct > 10": "Buyers will learn to stock up on promo days and stay away afterwards.",
    "destruction_count > 0": "The campaigns that destroy demand will eat the gains of the others.",
    "true": "Repeated discounts may become the price that buyers expect.",
}
CAMPAIGN_ADVICE_RULES = {
    "destruction_count > 0": "Retire the campaigns that destroyed demand.",
    "generation_count > 0": "Repeat the campaigns that generated demand.",
    "true": "Try other products, as no campaign has changed demand yet.",
}
DISCOUNT_ADVICE_RULES = {
    "discount > net_gmv": "Cut discount depth until the net sales pay for it.",
    "true": "Try a smaller discount on the best campaigns to see if their gain holds.",
}
TIMING_ADVICE_RULES = {
    "post_dip_pct > 10": "Space out promotions of the same products to limit stockpiling.",
    "true": "Keep the present spacing, and review it if dips pass a tenth of promo sales.",
}


def compute_verdict_metrics(scorecard_df: DataFrame) -> DataFrame:
    """Aggregate `executive_campaigns` into one row of metrics for the verdict."""

    def select_campaign_by_roi(agg_func: str) -> Sql:
        sort_key = value_if("struct(roi, campaign_id)", "discount > 0")
        return f"coalesce({agg_func}({sort_key}).campaign_id, 'none')"

    return scorecard_df.agg(
        *named_columns(
            program_verdict=rollups.PROGRAM_VERDICT,
            **rollups.VOLUME_METRICS,
            **rollups.VERDICT_COUNTS,
            **totals("net_gmv", "post_dip"),
            roi=rollups.ROI,
            net_positive_pct=rollups.NET_POSITIVE_PCT,
            post_dip_pct=pct(total("post_dip"), total("gmv")),
            avg_multiplier=mean("multiplier"),
            best_campaign=select_campaign_by_roi("max"),
            worst_campaign=select_campaign_by_roi("min"),
        )
    )


def program_verdict_text(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    model: LanguageModel | None = None,
) -> DataFrame:
    """Generate an executive verdict with findings and recommendations from the program's metrics.

    `model` is any callable that sends a prompt to a language model and returns its response. It is
    called once and receives only the aggregates in `prompt`. Without a model, the text is rendered
    from templates. `author` records which was used: MODEL or TEMPLATE.
    """
    return generate_verdict(
        executive_campaigns.of(Study.open(spark, data_dir, settings)), model
    )


def generate_verdict(
    scorecard_df: DataFrame, model: LanguageModel | None = None
) -> DataFrame:
    """Build `program_verdict_text` from computed or stored `executive_campaigns` rows."""
    spark = scorecard_df.sparkSession
    fact_exprs = ", ".join(
        f"format_string('{template}', {columns})"
        for template, columns in FACT_TEMPLATES.items()
    )
    verdict_df = cast_decimals_to_double(compute_verdict_metrics(scorecard_df)).select(
        "program_verdict",
        *named_columns(
            author="'TEMPLATE'",
            text=_render_verdict_template(),
            prompt=f"concat_ws('\\n- ', '{PROMPT_INSTRUCTIONS}', {fact_exprs})",
        ),
    )
    if model is None:
        return verdict_df
    row = verdict_df.first()
    result = row.asDict() | {"author": "MODEL", "text": model(row.prompt)}
    return spark.range(1).select(
        *(lit(value).alias(name) for name, value in result.items())
    )


def _render_verdict_template() -> Sql:
    """Build the templated verdict expression, with one line per section the prompt requests."""

    def render_findings(is_positive: bool) -> Sql:
        sentences = ", ".join(
            value_if(
                f"format_string('{template}', {metric})",
                f"({condition}) = {is_positive}",
            )
            for condition, template, metric in FINDING_RULES
        )
        return f"coalesce(nullif(concat_ws(' ', {sentences}), ''), 'Nothing in these figures.')"

    def build_case_expr(rules: dict[Sql, str]) -> Sql:
        when_clauses = " ".join(
            f"WHEN {condition} THEN '{text}'" for condition, text in rules.items()
        )
        return f"CASE {when_clauses} END"

    advice_rules = (CAMPAIGN_ADVICE_RULES, DISCOUNT_ADVICE_RULES, TIMING_ADVICE_RULES)
    sections = {
        "Verdict": f"format_string('%s. {SCOPE_TEMPLATE}', program_verdict, {FACT_TEMPLATES[SCOPE_TEMPLATE]})",
        "For": render_findings(True),
        "Against": render_findings(False),
        "Risk": build_case_expr(RISK),
        **{
            f"Recommendation {n}": build_case_expr(rules)
            for n, rules in enumerate(advice_rules, start=1)
        },
    }
    lines = ", ".join(
        f"concat('{title}: ', {expr})" for title, expr in sections.items()
    )
    return f"concat_ws('\\n', {lines})"
