"""Tests that per-symbol forests shuffle counts only for symbols that span multiple blocks."""

from tests.support import collect_records
from wickline.models import per_symbol
from wickline.operators.datasets import build_lag_holdout
from wickline.queries.inputs import load_series


def test_single_block_symbols_skip_count_shuffle(spark, learnable_dir, monkeypatch):
    block_counts = []
    original_held_out_scores = per_symbol._held_out_scores

    def spy_held_out_scores(blocks, *args):
        block_counts.append(blocks.count())
        return original_held_out_scores(blocks, *args)

    monkeypatch.setattr(per_symbol, "_held_out_scores", spy_held_out_scores)
    report = collect_records(
        per_symbol.evaluate_per_symbol_forests(
            build_lag_holdout(load_series(spark, learnable_dir))
        )
    )
    assert (
        block_counts == [0]
        and len(report) == 3
        and all(row["roc_auc"] > 0.8 for row in report)
    )
