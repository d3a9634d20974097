"""Running peaks and rising streaks of the close price: an example of a resumable function for `apply_per_series`."""

from typing import NamedTuple

import numpy as np
import pandas as pd

from wickline.operators.per_series import Resume

STREAK_SCHEMA = (
    "symbol string, ts timestamp, bar_no bigint, peak_close double, rising_run int"
)


class StreakState(NamedTuple):
    """State needed to resume the computation on later bars. NaN represents a missing close."""

    n_bars: int = 0
    peak: float = np.nan
    last_close: float = np.nan
    run: int = 0


def close_streaks(
    bars: pd.DataFrame, earlier: StreakState | None = None
) -> pd.DataFrame:
    """Add each bar's row number, running maximum close and current streak of consecutive increases."""
    earlier = earlier or StreakState()
    close = bars["close"].to_numpy()
    row_number = np.arange(1, len(bars) + 1)
    is_rising = close > np.concatenate([[earlier.last_close], close[:-1]])
    last_reset = np.maximum.accumulate(np.where(is_rising, -earlier.run, row_number))
    return bars.assign(
        bar_no=earlier.n_bars + row_number,
        peak_close=np.fmax(np.fmax.accumulate(close), earlier.peak),
        rising_run=row_number - last_reset,
    )


def _summarize_segment(bars: pd.DataFrame) -> tuple[float, StreakState]:
    last_bar = close_streaks(bars).iloc[-1]
    return bars["close"].iloc[0], StreakState(
        len(bars), last_bar["peak_close"], last_bar["close"], last_bar["rising_run"]
    )


def _merge_state(
    earlier: StreakState | None, summary: tuple[float, StreakState]
) -> StreakState:
    earlier = earlier or StreakState()
    first_close, segment = summary
    streak_continues = (
        segment.run == segment.n_bars - 1 and first_close > earlier.last_close
    )
    run_length = earlier.run + segment.n_bars if streak_continues else segment.run
    return StreakState(
        earlier.n_bars + segment.n_bars,
        np.fmax(earlier.peak, segment.peak),
        segment.last_close,
        run_length,
    )


RESUME_STREAKS = Resume(_summarize_segment, _merge_state)
