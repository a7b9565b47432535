"""Detector parameters.

Two presets describe the two detectors this library rebuilds:

* ``WINDOWED`` counts events per (window, IP) with a watermark, calls a window
  hot when its count reaches the threshold (``>=``) and *sweeps* the bot list
  every batch, releasing any stale address that was not detected again.
* ``RUNNING`` keeps a never-expiring running count per (window, IP), calls a
  window hot when its count exceeds the threshold (``>``) and releases a stale
  address only when it sends traffic again without being detected (*touch*).
"""

from __future__ import annotations

from dataclasses import dataclass, replace

SWEEP = "sweep"
TOUCH = "touch"


@dataclass(frozen=True)
class DetectorConfig:
    window_s: int = 10  # tumbling window length, aligned to the epoch
    threshold: int = 20  # events per window that make an IP a bot
    inclusive: bool = True  # True: count >= threshold, False: count > threshold
    watermark_s: int | None = 20  # event-time delay before a window closes; None keeps every window open
    ttl_s: int = 600  # release age in seconds; an age of exactly ttl_s is not stale
    release: str = SWEEP  # SWEEP or TOUCH
    step_s: int = 5  # micro-batch length in seconds

    def __post_init__(self) -> None:
        if self.release not in (SWEEP, TOUCH):
            raise ValueError(f"release must be {SWEEP!r} or {TOUCH!r}, not {self.release!r}")
        if self.window_s <= 0 or self.step_s <= 0:
            raise ValueError("window_s and step_s must be positive")

    def with_(self, **changes) -> "DetectorConfig":
        return replace(self, **changes)


WINDOWED = DetectorConfig(inclusive=True, watermark_s=20, release=SWEEP)
RUNNING = DetectorConfig(inclusive=False, watermark_s=None, release=TOUCH)
