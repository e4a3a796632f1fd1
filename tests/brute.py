"""Plain-Python statements of the rules, used as the brute-force side of tests."""

from __future__ import annotations

from collections import defaultdict


def sort_key(row):
    """Natural order for rows that may hold nulls."""
    return tuple((v is None, v if v is not None else 0) for v in row)


def visits_by_walk(sightings, poll_s=120, backoff_s=60, keep_last=False):
    """Walk each device's distinct times in order, one poll grid per visit."""
    by_mac = defaultdict(set)
    for mac, t in sightings:
        if mac is not None and t is not None:
            by_mac[mac].add(t)
    out = []
    for mac, times in by_mac.items():
        ts = sorted(times)
        if len(ts) < 2:
            continue
        visits = []
        s = last = ts[0]
        for t in ts[1:]:
            cell_t = -((s - t) // poll_s)
            cell_l = -((s - last) // poll_s)
            if cell_t > cell_l + 1:
                visits.append((s, last))
                s = t
            last = t
        visits.append((s, last))
        if not keep_last:
            visits = visits[:-1]
        for s, l in visits:
            cells = -((s - l) // poll_s)
            stay = poll_s * (cells + 1) - backoff_s
            out.append((mac, s, s + stay, stay))
    return sorted(out, key=sort_key)


def closed_buckets(values, width, t0=None, t1=None):
    """Map each value to the labels of the closed buckets holding it."""
    vals = [v for v in values if v is not None]
    if not vals:
        return {}
    t0 = min(vals) if t0 is None else t0
    t1 = max(vals) if t1 is None else t1
    labels = {}
    for v in vals:
        hit = []
        k = 0
        while t0 + k * width <= t1:
            start = t0 + k * width
            if start <= v <= start + width:
                hit.append(start)
            k += 1
        labels[v] = hit
    return labels


def rate(n, d):
    return None if not d else ((200 * n + d) // (2 * d)) / 100
