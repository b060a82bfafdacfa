"""The end-to-end batch job: from a batch's CSV files to gold tables, quality checks and logs."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

from pyspark.sql import Row

from tallyhouse.feeds import EVENTS, FEEDS, TICKETS, Feed
from tallyhouse.plans import bronze, catalog, enrichment, gold, reporting, silver
from tallyhouse.plans.audit import StepResult, Run, Step
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.lake import LAYERS, Lake
from tallyhouse.sources.landing import Landing
from tallyhouse.support.classifier import Classifier
from tallyhouse.support.keywords import KeywordClassifier

SETUP_STEP = "setup_workspace"
SET_UP = "Layers and logs are in place"
SET_UP_TO_REBUILD = "Layers and logs are in place for a rebuild"


@dataclass(frozen=True)
class BatchJob:
    """Updates a lake's ``feeds`` and their downstream metrics from a ``source``.

    With a landing area, each run ingests one batch into bronze. Exported tables already serve as bronze and
    are read in place. If ``catalog_prefix`` is set, each run ends by registering the tables in the catalog.
    """

    lake: Lake
    source: Landing | Dataset
    classifier: Classifier = KeywordClassifier()
    catalog_prefix: str | None = None
    feeds: tuple[Feed, ...] = FEEDS

    def run(self, batch_id: str, rebuild: bool = False) -> Run:
        """Ingest a new or previously loaded batch, in any order, and bring every table up to date with bronze.

        If the previous run left all tables complete, only this batch is merged and only the affected days and
        tickets are recomputed. Otherwise, or with ``rebuild``, the tables are rebuilt from all of bronze.
        """
        return self._execute(Run.start(self.lake, batch_id), rebuild)

    def resume(self) -> Run:
        """Resume the latest run, skipping completed steps. Only steps that may have been interrupted rebuild."""
        run = Run.resume(self.lake)
        return self._execute(
            run,
            rebuild=SETUP_STEP in run.finished
            and run.finished[SETUP_STEP].message != SET_UP,
        )

    def run_step(self, name: str) -> Run:
        """Rerun a single step of the latest run in full, such as enrichment after a classifier change.

        If its downstream steps aren't rerun too, the next run rebuilds their tables.
        """
        run = replace(Run.resume(self.lake), finished={})
        steps = (
            self._loading(run)
            | self._conforming(run)
            | self._publishing(run)
            | self._reporting(run)
        )
        if name not in steps:
            raise ValueError(
                f"Unknown step {name!r}; choose one of {', '.join(steps)}."
            )
        run.stage({name: steps[name]})
        return run

    def _execute(self, run: Run, rebuild: bool) -> Run:
        incremental = (
            isinstance(self.source, Landing)
            and not rebuild
            and self._in_step(run, run.previous_steps)
        )
        # A stage starts once the previous one is logged, so from then on an earlier attempt may have left partial writes.
        incremental_merge = (
            incremental and not run.finished.keys() >= self._loading(run).keys()
        )
        incremental_publish = (
            incremental and not run.finished.keys() >= self._conforming(run).keys()
        )

        def is_merged(feed: Feed) -> bool:
            entry = run.finished.get(f"silver_{feed.name}")
            return (
                entry.message == silver.UPSERTED
                if entry
                else incremental_merge and self.lake.silver(feed).exists()
            )

        merged_feeds = [
            feed.name for feed in self.feeds if incremental_publish and is_merged(feed)
        ]
        run.stage({SETUP_STEP: partial(self._set_up, rebuild)})
        run.stage(self._loading(run))
        run.stage(self._conforming(run, incremental_merge))
        run.stage(self._publishing(run, merged_feeds))
        run.stage(self._reporting(run))
        if self.catalog_prefix:
            run.stage(
                {
                    "register_tables": partial(
                        catalog.register, self.lake, self.catalog_prefix, self.feeds
                    )
                }
            )
        return run

    def _in_step(self, run: Run, completed: Mapping[str, Row]) -> bool:
        """Return whether every table-building step completed, and none ran before an upstream dependency."""
        stages = [
            self._loading(run).keys() & completed.keys(),
            self._conforming(run),
            self._publishing(run),
        ]
        if any(name not in completed for stage in stages for name in stage):
            return False
        attempts = [
            [completed[name].attempt for name in stage] for stage in stages if stage
        ]
        return all(
            max(upstream) <= min(downstream)
            for upstream, downstream in pairwise(attempts)
        )

    def _set_up(self, rebuild: bool) -> StepResult:
        self.lake.create()
        return StepResult(
            output_count=len(LAYERS), message=SET_UP_TO_REBUILD if rebuild else SET_UP
        )

    def _loading(self, run: Run) -> dict[str, Step]:
        if isinstance(self.source, Dataset):
            return {}
        return bronze.build_ingest_steps(
            self.lake, self.source, run.batch_id, self.feeds
        )

    def _conforming(self, run: Run, incremental: bool = False) -> dict[str, Step]:
        raw_source = self.source if isinstance(self.source, Dataset) else self.lake
        return silver.steps(
            run, raw_source, [run.batch_id], self.feeds, from_scratch=not incremental
        )

    def _publishing(
        self, run: Run, merged_feeds: Collection[str] = ()
    ) -> dict[str, Step]:
        """Build the gold and enrichment steps. ``merged_feeds`` names the feeds whose changes this run logged."""
        feed_names = [feed.name for feed in self.feeds]
        steps = {}
        if EVENTS.name in feed_names:
            steps |= gold.steps(run, touched_days_only=EVENTS.name in merged_feeds)
        if TICKETS.name in feed_names:
            steps |= enrichment.steps(
                self.lake, self.classifier, touched_only=TICKETS.name in merged_feeds
            )
        return steps

    def _reporting(self, run: Run) -> dict[str, Step]:
        return reporting.steps(run) if self._publishing(run) else {}
