"""Incremental refresh of a result store: plan, compute in batches (waves), commit, rebuild totals."""

import json
import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, array_except, expr, lit, size

from dayzero.concurrency import run_concurrently
from dayzero.functions.dates import date_literal
from dayzero.functions.expressions import Sql, named_columns, cast_decimals_to_double
from dayzero.impact.base import promo_orders
from dayzero.operators.campaign_set import CAMPAIGN_KEYS
from dayzero.plans.fingerprints import find_changed_inputs, input_fingerprints
from dayzero.plans.staleness import count_new_lines_per_campaign
from dayzero.plans.store import PAGES, ResultStore
from dayzero.sources.line_mark import LineMark
from dayzero.sources.workspace import fresh_path, pinned, run_scope, scratch
from dayzero.study import Analysis, Study

log = logging.getLogger(__name__)

ACTIONS = ("FROZEN", "UPDATE", "NEW")
FINGERPRINT_SECTION = input_fingerprints.__name__
# `promo_orders` comes first because the fingerprints and most sections depend on it.
FINGERPRINT_TABLES = (promo_orders, input_fingerprints)


@dataclass(frozen=True)
class Layout:
    """The outputs of an export. A layout must include every section already in the target store.

    Attributes:
        sections: Tables keyed by campaign, in which no campaign's rows depend on another campaign.
        tables: Program-wide tables, built from the export's stored sections after each run.
        prepare: Computes the tables shared by the sections, given a study and a scratch folder.
        pages: Builds one nested row per campaign, given a function that loads sections by name.
            Each row is stored as a separate JSON file.
    """

    sections: Mapping[str, Analysis]
    tables: Mapping[str, Callable[["Export"], DataFrame]] = field(default_factory=dict)
    prepare: Callable[[Study, str], None] | None = None
    pages: Callable[[Callable[[str], DataFrame]], DataFrame] | None = None

    @property
    def parts(self) -> list[str]:
        """The names of all per-campaign outputs."""
        return [*self.sections, PAGES] if self.pages else list(self.sections)

    def with_fingerprints(self) -> "Layout":
        """Return a copy of this layout that also stores each campaign's input fingerprints."""
        return replace(
            self, sections={**self.sections, FINGERPRINT_SECTION: input_fingerprints}
        )


@dataclass
class Report:
    """Summary of an attempt: campaigns per action, rejected sheet lines, campaigns stored, errors."""

    attempt: int
    actions: dict[str, int]
    rejected_sheet_lines: dict[str, int]
    processed: int = 0
    failed: dict[str, str] = field(default_factory=dict)


class ExportFailed(RuntimeError):
    """Some tables could not be written. Previously committed campaigns remain readable."""

    def __init__(self, report: Report):
        super().__init__(
            f"Attempt {report.attempt} failed in: {', '.join(report.failed)}"
        )
        self.report = report


class LayoutMismatch(ValueError):
    """A run would drop existing sections, or requires a section that is missing from the store."""


class Export:
    """Exports a study's campaigns to a result store, maintaining fingerprints if the store has them."""

    def __init__(self, study: Study, layout: Layout, output_dir: str):
        self.study = study
        self.store = ResultStore(study.spark, output_dir)
        self.layout = layout.with_fingerprints() if self._has_fingerprints() else layout

    def plan(self, force: bool = False) -> DataFrame:
        """Return each campaign's `refresh_action` and, if it is fully stored, its manifest entry.

        Retention and repeat purchases keep changing for two months, and lines arrive late, so a
        stored campaign gets an UPDATE until it is old enough to be FROZEN. `force` disables freezing.
        """
        settings = self.study.settings
        missing_sections = array_except(lit(self.layout.parts), "sections")
        stored_df = self.store.campaigns.filter(size(missing_sections) == 0).drop(
            "refresh_action"
        )
        age_days = f"datediff({date_literal(settings.as_of)}, promo_date)"
        action_expr = f"""
            CASE WHEN batch IS NULL THEN 'NEW'
                 WHEN {not force} AND {age_days} > {settings.freeze_after_days} THEN 'FROZEN'
                 ELSE 'UPDATE' END
        """
        joined_df = self.study.campaigns.calendar.join(
            stored_df, list(CAMPAIGN_KEYS), "left"
        )
        return joined_df.select("*", *named_columns(refresh_action=action_expr))

    def staleness(self) -> DataFrame:
        """Return each campaign's `refresh_action` and counts of new lines since it was stored.

        See `count_new_lines_per_campaign`. Nothing is written to the store.
        """
        new_line_counts = cast_decimals_to_double(
            count_new_lines_per_campaign(self.study, self.store, self._mark)
        )
        return (
            self.plan()
            .select("campaign_id", "refresh_action")
            .join(new_line_counts, "campaign_id")
        )

    def changes(self) -> DataFrame:
        """Return the inputs that have changed since each stored campaign was computed.

        See `find_changed_inputs`. Read-only. Raises `LayoutMismatch` if the store has no fingerprints.
        """
        if not self._has_fingerprints():
            raise LayoutMismatch(
                f"{self.store.path} has no fingerprints; recheck it once first."
            )
        campaign_ids = _get_fingerprinted_campaign_ids(self.store.campaigns)
        return self._changes_of(campaign_ids, self._study_of(campaign_ids))

    def run(
        self,
        force: bool = False,
        wave_starts: Sequence[date] = (),
        thaw: bool = False,
        recheck: bool = False,
    ) -> Report:
        """Compute the campaigns that are not frozen and upsert them into the store.

        Stored campaigns that are no longer in the sheet are dropped. `wave_starts` splits a long
        backfill at the given promo dates into waves that are committed sequentially, oldest first,
        so a restart skips the frozen campaigns of completed waves. With `thaw`, frozen campaigns
        made stale by late-arriving lines are also updated. The rest advance to this run's
        watermark, so the next check only considers lines that arrive after it.

        With `recheck`, frozen campaigns are updated if their `input_fingerprints` changed for any
        reason. This rescans their date ranges but rewrites only the campaigns that changed. The first
        recheck of a store computes all campaigns, and later runs keep their fingerprints current.
        """
        if recheck:
            self.layout = self.layout.with_fingerprints()
        if extra_sections := sorted(
            self.store.section_names.difference(self.layout.parts)
        ):
            raise LayoutMismatch(
                f"{self.store.path} has other sections too: {', '.join(extra_sections)}."
            )
        plan = self.plan(force)
        with run_scope():
            plan = self._thawed(plan) if thaw else plan
            recheck_study = None
            if recheck and self._has_fingerprints():
                plan, recheck_study = self._rechecked(plan)
            plan = plan.select("*", *named_columns(wave=_wave_number(wave_starts)))
            return self._carry_out(plan, thaw, recheck_study)

    def section(self, name: str) -> DataFrame:
        """Read a stored section, or return an empty DataFrame with its schema if the store is empty."""
        if self.store.is_empty():
            empty_study = self.study.about(self.study.campaigns.products.limit(0))
            return cast_decimals_to_double(
                self.layout.sections[name](empty_study)
            ).limit(0)
        return self.store.section(name)

    @cached_property
    def _mark(self) -> LineMark:
        """The watermark, captured before any section runs so lines arriving mid-run count as new."""
        return LineMark.of(self.study.booked_lines())

    def _thawed(self, plan: DataFrame) -> DataFrame:
        frozen_study = self._study_of(plan.filter("refresh_action = 'FROZEN'"))
        new_line_counts = count_new_lines_per_campaign(
            frozen_study, self.store, self._mark
        )
        return _mark_stale_for_update(plan, new_line_counts.filter("is_stale"))

    def _rechecked(self, plan: DataFrame) -> tuple[DataFrame, Study]:
        """Return the updated plan and a study holding all campaigns' fingerprints for the waves to reuse."""
        recheck_study = self._study_of(plan)
        _persist_fingerprints(recheck_study, fresh_path(recheck_study.spark, "recheck"))
        frozen_ids = _get_fingerprinted_campaign_ids(
            plan.filter("refresh_action = 'FROZEN'")
        )
        return (
            _mark_stale_for_update(plan, self._changes_of(frozen_ids, recheck_study)),
            recheck_study,
        )

    def _has_fingerprints(self) -> bool:
        return FINGERPRINT_SECTION in self.store.section_names

    def _changes_of(self, campaigns: DataFrame, study: Study) -> DataFrame:
        fingerprint_dfs = self.store.section(FINGERPRINT_SECTION), input_fingerprints(
            study
        )
        return find_changed_inputs(
            *(df.join(campaigns, "campaign_id", "left_semi") for df in fingerprint_dfs)
        )

    def _study_of(self, campaigns: DataFrame) -> Study:
        products = self.study.campaigns.products
        return self.study.about(products.join(campaigns, "campaign_id", "left_semi"))

    def _carry_out(
        self,
        plan: DataFrame,
        advance_frozen_watermarks: bool,
        recheck_study: Study | None,
    ) -> Report:
        counts = (
            plan.groupBy("wave", "refresh_action")
            .agg(*named_columns(size="count(*)"))
            .collect()
        )
        settings_json = json.dumps(asdict(self.study.settings), default=str)
        attempt_id = self.store.start_attempt(settings_json, self._mark)
        if advance_frozen_watermarks:
            checked_in_expr = (
                f"IF(refresh_action = 'FROZEN', {int(attempt_id)}, checked_in)"
            )
            plan = plan.withColumn("checked_in", expr(checked_in_expr))
        action_counts = {
            name: sum(r.size for r in counts if r.refresh_action == name)
            for name in ACTIONS
        }
        report = Report(
            int(attempt_id), action_counts, self.study.tables.rejected_sheet_lines
        )
        waves = sorted({row.wave for row in counts} - {0})
        try:
            for wave in waves:
                wave_campaigns = plan.filter(f"wave = {wave}")
                self._write_wave(
                    wave_campaigns, f"{attempt_id}/{wave}", report, recheck_study
                )
                self.store.commit(self._manifest_after(plan, attempt_id, wave))
                report.processed += sum(row.size for row in counts if row.wave == wave)
            if not waves:
                self.store.commit(plan)
            self._write_each(self.layout.tables, self._write_table, report)
        finally:
            self.store.finish_attempt(attempt_id, json.dumps(asdict(report)))
            log.info("Export to %s: %s", self.store.path, report)
        return report

    def _write_wave(
        self,
        campaigns: DataFrame,
        batch: str,
        report: Report,
        recheck_study: Study | None,
    ) -> None:
        study = self._study_of(campaigns)
        layout = self.layout
        store = self.store

        def write_section(name: str) -> None:
            store.write_section(
                batch, name, cast_decimals_to_double(layout.sections[name](study))
            )

        def write_pages(_: str) -> None:
            pages = layout.pages(
                lambda name: store.written_in([batch], name).drop("batch")
            )
            store.write_pages(
                batch, study.campaigns.calendar.join(pages, "campaign_id")
            )

        with scratch(study.spark, "export") as folder:
            log.info(
                "Batch %s covers %d promo days.", batch, len(study.campaigns.promo_days)
            )
            if recheck_study:
                wave_campaigns = study.campaigns.lookup(study.campaigns.calendar)
                for table in FINGERPRINT_TABLES:
                    study.provide(
                        table,
                        table(recheck_study).join(
                            wave_campaigns, "campaign_id", "left_semi"
                        ),
                    )
            elif FINGERPRINT_SECTION in layout.sections:
                # Fingerprint before any section runs, so rows arriving mid-run are detected as changes.
                self._write_each(
                    [FINGERPRINT_SECTION],
                    lambda _: _persist_fingerprints(study, folder),
                    report,
                )
            if layout.prepare:
                self._write_each(
                    ["shared tables"], lambda _: layout.prepare(study, folder), report
                )
            self._write_each(layout.sections, write_section, report)
            if layout.pages:
                self._write_each([PAGES], write_pages, report)

    def _write_table(self, name: str) -> None:
        df = self.layout.tables[name](self)
        self.store.publish_table(name, cast_decimals_to_double(df))

    def _write_each(
        self, names: Collection[str], write_fn: Callable[[str], None], report: Report
    ) -> None:
        """Attempt every write so the report lists all failures, then raise if any failed."""
        futures = run_concurrently(self.study.spark, write_fn, names)
        errors = {
            name: future.exception()
            for name, future in zip(names, futures)
            if future.exception()
        }
        report.failed.update({name: str(error) for name, error in errors.items()})
        if errors:
            raise ExportFailed(report) from next(iter(errors.values()))

    def _manifest_after(self, plan: DataFrame, attempt_id: str, wave: int) -> DataFrame:
        """Return new manifest entries for completed waves and existing ones for other stored campaigns."""
        is_completed = f"wave BETWEEN 1 AND {wave}"
        completed_df = plan.filter(is_completed).withColumns(
            {
                "computed_as_of": lit(self.study.settings.as_of),
                "attempt": lit(int(attempt_id)),
                "checked_in": lit(int(attempt_id)),
                "batch": expr(f"concat('{attempt_id}/', wave)"),
                "sections": lit(self.layout.parts),
            }
        )
        return completed_df.unionByName(
            plan.filter(f"NOT ({is_completed}) AND batch IS NOT NULL")
        )


def _persist_fingerprints(study: Study, folder: str) -> None:
    for table in FINGERPRINT_TABLES:
        study.keep(table, folder)


def _get_fingerprinted_campaign_ids(campaigns: DataFrame) -> DataFrame:
    """Return the IDs of campaigns with fingerprints. A failed first recheck leaves some without."""
    return campaigns.filter(array_contains("sections", FINGERPRINT_SECTION)).select(
        "campaign_id"
    )


def _mark_stale_for_update(plan: DataFrame, stale_df: DataFrame) -> DataFrame:
    """Set `refresh_action` to UPDATE for every campaign that appears in `stale_df`."""
    stale_flags = pinned(
        stale_df.select("campaign_id", *named_columns(is_stale="true")).distinct()
    )
    return (
        plan.join(stale_flags, "campaign_id", "left")
        .withColumn("refresh_action", expr("IF(is_stale, 'UPDATE', refresh_action)"))
        .drop("is_stale")
    )


def _wave_number(wave_starts: Sequence[date]) -> Sql:
    """Return a SQL expression for a campaign's 1-based wave number, or 0 if it is frozen."""
    wave_increments = "".join(
        f" + int(promo_date >= {date_literal(day)})" for day in wave_starts
    )
    return f"IF(refresh_action = 'FROZEN', 0, 1{wave_increments})"
