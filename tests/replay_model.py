"""A literal, batch-by-batch model of the detectors for checking the closed-form replay.

It loops over micro-batches in order and applies the rules one step at a
time, exactly as a stream would: count, find hot IPs, release, upsert, label.
It is slow and meant for small test inputs only.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass, field


@dataclass
class ModelResult:
    labels: list = field(default_factory=list)  # (row index, is_bot)
    history: list = field(default_factory=list)  # (batch_time, ip, change, requests, added_time)
    final: dict = field(default_factory=dict)  # ip -> (requests, added_time)
    summary: list = field(default_factory=list)  # per batch dicts
    late: list = field(default_factory=list)  # (row index, watermark)
    updates: list = field(default_factory=list)  # (batch_time, ws, ip, cumulative count)


def simulate(rows, start, *, threshold=20, inclusive=True, ttl=600, watermark=None, release="sweep",
             window=10) -> ModelResult:
    """``rows``: dicts with ``ip``, ``t`` (epoch seconds or None), ``bseq`` and ``bclock``.
    ``start``: dict ip -> (requests, added_time)."""
    by_batch = defaultdict(list)
    clocks = {}
    for i, r in enumerate(rows):
        by_batch[r["bseq"]].append(i)
        clocks[r["bseq"]] = r["bclock"]
    counts = defaultdict(int)
    reg = dict(start)
    max_t = None
    out = ModelResult()
    for bseq in sorted(by_batch):
        clock = clocks[bseq]
        idx = by_batch[bseq]
        wm = None if watermark is None or max_t is None else max_t - watermark
        touched, seen = set(), set()
        counted = late = 0
        batch_max = None
        for i in idx:
            r = rows[i]
            if r["t"] is None or r["ip"] is None:
                continue
            batch_max = r["t"] if batch_max is None else max(batch_max, r["t"])
            ws = r["t"] - r["t"] % window
            if wm is not None and ws + window <= wm:
                late += 1
                out.late.append((i, wm))
                continue
            counts[(r["ip"], ws)] += 1
            counted += 1
            touched.add((r["ip"], ws))
            seen.add(r["ip"])
        if batch_max is not None:
            max_t = batch_max if max_t is None else max(max_t, batch_max)
        hot = {}
        for ip, ws in touched:
            n = counts[(ip, ws)]
            out.updates.append((clock, ws, ip, n))
            if (n >= threshold) if inclusive else (n > threshold):
                hot[ip] = max(hot.get(ip, 0), n)
        released = 0
        for ip, (req, added) in sorted(reg.items()):
            if added is None or ip in hot or clock - added <= ttl:
                continue
            if release == "touch" and ip not in seen:
                continue
            out.history.append((clock, ip, "released", req, added))
            del reg[ip]
            released += 1
        for ip, n in sorted(hot.items()):
            out.history.append((clock, ip, "refreshed" if ip in reg else "added", n, clock))
            reg[ip] = (n, clock)
        flagged = 0
        for i in idx:
            flag = rows[i]["ip"] is not None and rows[i]["ip"] in reg
            flagged += flag
            out.labels.append((i, flag))
        out.summary.append(dict(batch_time=clock, rows=len(idx), counted=counted, late=late, hot_ips=len(hot),
                                released=released, listed=len(reg), flagged=flagged))
    out.final = reg
    return out
