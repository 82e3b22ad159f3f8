"""Small, direct Python versions of the iterative algorithms, written from
their definitions, used to check the distributed implementations."""

from __future__ import annotations

import math
from collections import Counter
from fractions import Fraction


def entropy_of(vals: list[float]) -> float:
    s = sum(vals)
    if s <= 0:
        return 0.0
    return math.log(s) - sum(v * math.log(v) for v in vals if v > 0) / s


def entropy_cuts(values: list[float], threshold: float = 5.2) -> list[tuple[int, float]]:
    v = sorted(values)
    out = []

    def split(lo: int, hi: int):
        if hi - lo < 2:
            return
        best, best_i = None, None
        for i in range(lo + 1, hi):
            score = ((i - lo + 1) * entropy_of(v[lo:i + 1]) + (hi - i) * entropy_of(v[i + 1:hi + 1])) / (hi - lo + 1)
            score = round(score, 9)
            if best is None or score < best:
                best, best_i = score, i
        out.append((best_i, v[best_i]))
        if best < threshold:
            return
        split(lo, best_i)
        split(best_i, hi)

    if len(v) >= 3:
        split(0, len(v) - 1)
    return sorted(out)


def chi_square_stat(table: dict[tuple, int]) -> tuple[float, int]:
    rows = Counter()
    cols = Counter()
    for (a, b), o in table.items():
        rows[a] += o
        cols[b] += o
    n = sum(rows.values())
    stat = 0.0
    for a in rows:
        for b in cols:
            e = rows[a] * cols[b] / n
            o = table.get((a, b), 0)
            stat += (o - e) ** 2 / e
    return stat, (len(rows) - 1) * (len(cols) - 1)


def chimerge_positions(labels_in_rank_order: list[str], p_of, size: int = 30,
                       p_threshold: float = 0.35) -> list[int]:
    n = len(labels_in_rank_order)
    bounds = [i * size for i in range(n // size + 1)]
    while True:
        merged = False
        i = 0
        new = list(bounds)
        removed = set()
        while i + 2 < len(bounds):
            b1, b2, b3 = bounds[i], bounds[i + 1], bounds[i + 2]
            table = Counter()
            for r in range(b1, b3):
                table[(0 if r < b2 else 1, labels_in_rank_order[r])] += 1
            stat, dof = chi_square_stat(dict(table))
            p = p_of(stat, dof) if dof > 0 else None
            if p is not None and p > p_threshold:
                removed.add(b2)
                merged = True
            i += 2
        bounds = [b for b in new if b not in removed]
        if not merged:
            break
    return [b - 1 for b in bounds if b != 0]


def leading_digits(lo: int, hi: int) -> int:
    return len({str(i)[0] for i in range(lo, hi + 1)})


def split_345(lo: int, hi: int) -> list[int]:
    m = leading_digits(lo, hi)
    span = Fraction(hi - lo)
    if m in (3, 6, 9):
        w = round(span / 3)
        pts = [lo, lo + w, lo + 2 * w, hi]
    elif m == 7:
        w = round(span / 7)
        pts = [lo, lo + 2 * w, lo + 5 * w, hi]
    elif m in (2, 4, 8):
        w = round(span / 4)
        pts = [lo, lo + w, lo + 2 * w, lo + 3 * w, hi]
    else:
        w = round(span / 5)
        pts = [lo, lo + w, lo + 2 * w, lo + 3 * w, lo + 4 * w, hi]
    return [min(p, hi) for p in pts]


def intuitive_points(lo: int, hi: int) -> list[int]:
    first = split_345(lo, hi)
    pts = set()
    for a, b in zip(first[:-1], first[1:]):
        pts.update(split_345(a, b))
    return sorted(pts)


def haar(x: list[float], levels: int) -> dict:
    out = {}
    cur = list(x)
    for lev in range(1, levels + 1):
        if len(cur) % 2:
            cur = cur + [cur[0]]
        a = [(cur[2 * k] + cur[2 * k + 1]) / math.sqrt(2) for k in range(len(cur) // 2)]
        d = [(cur[2 * k] - cur[2 * k + 1]) / math.sqrt(2) for k in range(len(cur) // 2)]
        for k, val in enumerate(d):
            out[("d", lev, k)] = val
        cur = a
    for k, val in enumerate(cur):
        out[("a", levels, k)] = val
    return out
