"""Resumable end-to-end pipeline from raw listings and landed feeds to a saved, evaluated model."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from wickline.operators.bars import LOOKBACK_DAYS
from wickline.plans import acquire
from wickline.plans.experiments import (
    LAG_ARTIFACTS,
    LagSettings,
    fit_lag_model,
    save_lag_results,
)
from wickline.session import create_small_dataframe
from wickline.sources.feeds import deduplicate_feed_lines
from wickline.sources.files import Journal, mark_superseded
from wickline.sources.scratch import materialize

log = logging.getLogger(__name__)

_COUNTS = (
    "n_universe",
    "n_collected",
    "n_bars",
    "n_train",
    "n_test",
    "n_test_symbols",
    "n_test_up",
)
SUMMARY_SCHEMA = (
    ", ".join(f"{name} bigint" for name in _COUNTS)
    + ", accuracy double, roc_auc double"
)


class Stage(NamedTuple):
    """A pipeline stage that receives upstream metrics, writes its output and returns its own metrics."""

    name: str
    settings: dict
    run: Callable[[dict], dict]


def run_stages(journal: Journal, stages: Sequence[Stage]) -> dict:
    """Run the stages, skipping those already completed with the same settings, and return their combined metrics.

    A stage is recorded in the journal only after it succeeds. Before it runs, its entry and all downstream entries
    are cleared, so partial output or output built from stale input is never treated as complete.
    """
    metrics: dict = {}
    for index, stage in enumerate(stages):
        finished = journal.value.get("finished", [])
        stage_key = {"stage": stage.name, "settings": stage.settings}
        if index < len(finished) and finished[index]["identity"] == stage_key:
            log.info("Skipping the finished stage %s", stage.name)
        else:
            journal.record({"finished": finished[:index]})
            journal.record(
                {
                    "finished": [
                        *finished[:index],
                        {"identity": stage_key, "figures": stage.run(metrics)},
                    ]
                }
            )
        metrics |= journal.value["finished"][index]["figures"]
    return metrics


def run_chain(
    listings: DataFrame,
    feeds: DataFrame,
    out_dir: str,
    end: datetime,
    days: float = LOOKBACK_DAYS,
    settings: LagSettings = LagSettings(),
) -> DataFrame:
    """Build the universe, collect its bars, run the lag experiment and return a one-row summary.

    Each stage reads the previous stage's output from `out_dir`. Rerunning with the same directory skips completed
    stages, so use a new directory for new input data.
    """
    spark = listings.sparkSession

    def build_universe(_: dict) -> dict:
        return {"n_universe": acquire.build_universe(listings, out_dir).count()}

    def collect_bars(_: dict) -> dict:
        universe = acquire.read_universe(spark, out_dir)
        return {
            "n_collected": acquire.collect_bars(
                feeds, universe, out_dir, end, days, with_origin=True
            ).count()
        }

    def run_experiment(upstream_metrics: dict) -> dict:
        mark_superseded(spark, out_dir, *LAG_ARTIFACTS)
        if not upstream_metrics["n_collected"]:
            return {}
        bars = materialize(
            deduplicate_feed_lines(
                acquire.read_collected_bars(spark, out_dir, with_origin=True)
            )
        )
        model, holdout = fit_lag_model(bars, settings)
        report = (
            save_lag_results(model, holdout, out_dir).first().asDict() if model else {}
        )
        return {"n_bars": bars.count()} | holdout.sizes() | report

    stages = [
        Stage("universe", {}, build_universe),
        Stage("bars", {"end": end.isoformat(), "days": days}, collect_bars),
        Stage("model", asdict(settings), run_experiment),
    ]
    metrics = run_stages(Journal(spark, f"{out_dir}/progress"), stages)
    return create_small_dataframe(
        spark, [dict.fromkeys(_COUNTS, 0) | metrics], SUMMARY_SCHEMA
    )
