"""NumPy kernel of additive Holt-Winters, vectorised across parameter candidates and folds.

Used only inside Spark tasks (``applyInPandas``) by ``airseries.operators.holt_winters``.

Model, for period ``m`` and zero-based time ``t``::

    e[t] = y[t] - (l[t-1] + b[t-1] + s[t-m])
    l[t] = A (y[t] - s[t-m]) + (1 - A)(l[t-1] + b[t-1])
    b[t] = B (l[t] - l[t-1]) + (1 - B) b[t-1]
    s[t] = G (y[t] - l[t])   + (1 - G) s[t-m]
    yhat[T+h] = l[T] + h b[T] + s[T - m + 1 + (h-1) mod m]

Start values from the first two periods: with ``m1``, ``m2`` their means, ``b0 = (m2 - m1)/m`` and
``c(t) = m1 + b0 (t - (m-1)/2)``: ``l[m-1] = c(m-1)``, ``b[m-1] = b0`` and ``s[j]`` the mean of
``y[j] - c(j)`` and ``y[j+m] - c(j+m)``.  The recursion runs from ``t = m``; the training error is
``sum over t = m..N-1 of e[t]^2``.

Fitting searches a parameter grid.  The whole grid is screened in float32 on the standardised series
(the error is invariant to shifting y, and scales with its square), leaving out candidates as soon as
their growing error rules them out.  Where many windows of one length are fitted, most candidates' errors are
first estimated from those of a few (see ``Estimates``).  Every candidate whose screened error is within a safety band of
the screened minimum is re-scored exactly in float64, and the best is then refined by a shrinking local
search that only accepts lower errors.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


def grid(values) -> np.ndarray:
    """All (alpha, beta, gamma) combinations of ``values``, in lexicographic order."""
    v = np.asarray(values, dtype=np.float64)
    a, b, g = np.meshgrid(v, v, v, indexing="ij")
    return np.stack([a.ravel(), b.ravel(), g.ravel()], axis=1)


def start_values(Y: np.ndarray, m: int):
    """Start level, trend and seasonals for each column of ``Y`` (shape ``(T, F)``)."""
    m1 = Y[:m].mean(axis=0)
    m2 = Y[m : 2 * m].mean(axis=0)
    b0 = (m2 - m1) / m
    t = np.arange(2 * m, dtype=np.float64)[:, None]
    c = m1[None, :] + b0[None, :] * (t - (m - 1) / 2.0)
    dev = Y[: 2 * m] - c
    s0 = (dev[:m] + dev[m : 2 * m]) / 2.0
    return c[m - 1], b0, s0


def run(Y: np.ndarray, m: int, params: np.ndarray, ends: np.ndarray | None = None):
    """Exact float64 recursion of each column of ``Y`` at each candidate.

    ``Y``: ``(T, F)``; ``params``: ``(F, C, 3)`` or ``(C, 3)`` shared by all columns.
    Returns ``sse (F, C)``, ``level (F, C)``, ``trend (F, C)`` and ``season (F, C, m)``, the last ``m``
    seasonal values in time order.  ``ends`` gives columns of unequal length, longest first: column ``f`` ends
    before row ``ends[f]``.
    """
    Y = np.asarray(Y, dtype=np.float64)
    T, F = Y.shape
    P = params if params.ndim == 3 else np.broadcast_to(params, (F,) + params.shape)
    A, B, G = (np.ascontiguousarray(P[..., i]) for i in range(3))
    A1, B1, G1 = 1.0 - A, 1.0 - B, 1.0 - G
    C = A.shape[1]
    l0, b0, s0 = start_values(Y, m)
    level = np.repeat(l0[:, None], C, axis=1)
    trend = np.repeat(b0[:, None], C, axis=1)
    season = np.repeat(s0[:, :, None], C, axis=2)  # (m, F, C), season[j] holds the latest s at phase j
    sse = np.zeros((F, C))
    last_level, last_trend, last_season = np.empty((F, C)), np.empty((F, C)), np.empty((F, C, m))
    ends = np.full(F, T) if ends is None else np.asarray(ends)
    done, total = m, sse
    for stop in np.unique(ends):
        active = np.count_nonzero(ends >= stop)
        level, trend, season, sse = level[:active], trend[:active], season[:, :active], sse[:active]
        A, B, G, A1, B1, G1 = (x[:active] for x in (A, B, G, A1, B1, G1))
        level = _advance(Y[:, :active], done, stop, (A, B, G, A1, B1, G1), level, trend, season, sse)
        over = slice(np.count_nonzero(ends > stop), active)
        last_level[over], last_trend[over] = level[over], trend[over]
        order = [(stop - m + k) % m for k in range(m)]
        last_season[over] = np.moveaxis(season[order, over], 0, -1)
        done = stop
    return total, last_level, last_trend, last_season


def _advance(Y, start, stop, factors, level, trend, season, sse):
    """Run the recursion from row ``start`` to before ``stop``; updates its states in place, except the level, which it returns."""
    A, B, G, A1, B1, G1 = factors
    m = len(season)
    # Preallocated buffers; every step evaluates the recursion above in the same order of operations.
    lb, e, u, new_level, yt = (np.empty(level.shape) for _ in range(5))
    with np.errstate(over="ignore", invalid="ignore"):
        for t in range(start, stop):
            yt[:] = Y[t][:, None]  # spread once, as arrays of one shape are quicker to work on
            s_old = season[t % m]
            np.add(level, trend, out=lb)
            np.add(lb, s_old, out=e)
            np.subtract(yt, e, out=e)
            np.multiply(e, e, out=e)
            sse += e
            np.subtract(yt, s_old, out=e)
            np.multiply(A, e, out=e)
            np.multiply(A1, lb, out=u)
            np.add(e, u, out=new_level)
            np.subtract(new_level, level, out=e)
            np.multiply(B, e, out=e)
            np.multiply(B1, trend, out=u)
            np.add(e, u, out=trend)
            np.subtract(yt, new_level, out=e)
            np.multiply(G, e, out=e)
            np.multiply(G1, s_old, out=u)
            np.add(e, u, out=s_old)
            level, new_level = new_level, level
    return level


# Elements per working array of the screening pass: small enough for the arrays of one step to stay
# in the CPU cache, which roughly halves the time against screening many folds in one array.
SCREEN_BLOCK_ELEMENTS = 80_000
# Every so many candidates are tried first, then those around the best of them, at most so far off in each
# parameter.  The numbers only decide how early the others are left out, not which candidate wins.
SPREAD = 85
AROUND = 0.1001


class Estimates(NamedTuple):
    """How the errors of most candidates follow from those of a few, for windows of one length and period.

    A candidate's training error is a quadratic form of the window's values, and the forms of neighbouring candidates
    are so alike that a few hundred span them all.  The weights therefore hold for any series.
    """

    nodes: np.ndarray  # candidates whose errors are computed
    others: np.ndarray  # candidates whose errors are estimated: errors of nodes @ weights
    weights: np.ndarray
    wild: np.ndarray  # all other candidates, the quickest to go wrong first


# Made-up series from which the weights are found, and candidates that the others are estimated from.
PROBES = 576
NODES = 300
# Candidates whose error is mostly so many times the least one aren't estimated; they drop out early anyway.
WILD = 30.0
WILD_TOGETHER = 600
# Estimates may be wrong by this share of the least error.  A window where one is found further off is screened in full.
ESTIMATE_MARGIN = 0.05


def probe_errors(width: int, m: int, params: np.ndarray, seed: int, count: int) -> np.ndarray:
    """Errors of all candidates on ``count`` made-up series: noise to random walks, with and without seasons."""
    g = np.random.default_rng(seed)
    memory, seasonal, noisy = (g.choice(v, count) for v in ((0.0, 0.5, 0.9, 0.97, 1.0), (0.0, 0.3, 1.0), (0.0, 0.2, 0.5)))
    walk = g.normal(size=(width, count))
    for t in range(1, width):
        walk[t] += memory * walk[t - 1]
    season = np.repeat(g.normal(size=(-(-m // 4), count)), 4, axis=0)[np.arange(width) % m]
    return _screen_columns(walk / walk.std(axis=0) + seasonal * season + noisy * g.normal(size=(width, count)), m, params)


def estimates(errors: np.ndarray) -> Estimates:
    """Choose the nodes one by one, each the candidate that those before explain least, and solve for the weights."""
    errors = np.where(np.isfinite(errors), errors, np.inf)
    errors = errors / errors.min(axis=1, keepdims=True)
    typical = np.median(errors, axis=0)
    tame = np.isfinite(errors).all(axis=0) & (typical < WILD)
    others, wild = np.nonzero(tame)[0], np.nonzero(~tame)[0]
    # Candidates that are never near the least error need less precision.
    scale = np.quantile(errors[:, others], 0.05, axis=0)
    M = errors[:, others] / scale
    left = np.einsum("ij,ij->j", M, M)
    basis, chosen = np.empty((min(NODES, *M.shape), len(M))), []
    for k in range(len(basis)):
        chosen.append(int(left.argmax()))
        q = M[:, chosen[-1]]
        for _ in range(2):
            q = q - (basis[:k] @ q) @ basis[:k]
        basis[k] = q / np.linalg.norm(q)
        left -= (basis[k] @ M) ** 2
        left[chosen] = -1.0
    weights = np.linalg.solve(basis @ M[:, chosen], basis @ M) * scale / scale[chosen][:, None]
    return Estimates(others[chosen], others, weights, wild[np.argsort(-typical[wild])])


def _screen_estimated(Y: np.ndarray, m: int, params: np.ndarray, known: Estimates) -> np.ndarray:
    """Errors as of ``screen``: computed for all candidates whose estimate comes near the least error, and for those without one."""
    C, F = len(params), Y.shape[1]
    guess = _screen_columns(Y, m, params[known.nodes]) @ known.weights
    guess = np.where(np.isfinite(guess), guess, np.inf)
    first = np.unique(known.others[guess.argmin(axis=1)])
    least = _screen_columns(Y, m, params[first])
    least = np.where(np.isfinite(least), least, np.inf).min(axis=1)
    limit = _with_band(least, Y)
    near = known.others[(guess <= (limit + ESTIMATE_MARGIN * least)[:, None]).any(axis=0)]
    out = np.full((F, C), np.inf)
    for some in (near, *(known.wild[i : i + WILD_TOGETHER] for i in range(0, len(known.wild), WILD_TOGETHER))):
        out[:, some] = _screen_in_blocks(Y, m, params[some], limit, SCREEN_BLOCK_ELEMENTS // 4)
    computed = out[:, known.others]
    off = np.where(computed <= limit[:, None], np.abs(guess - computed), 0.0).max(axis=1)
    unsure = np.nonzero(~(off <= ESTIMATE_MARGIN * least))[0]
    if len(unsure):
        out[unsure] = screen(Y[:, unsure], m, params)
    return out


def screen(Y: np.ndarray, m: int, params: np.ndarray, known: Estimates | None = None) -> np.ndarray:
    """Approximate training error of every candidate in float32 on the standardised series.

    ``Y``: ``(T, F)``; ``params``: ``(C, 3)``.  Returns ``(F, C)`` errors on the scale of ``Y``; infinity for
    candidates that can't be the best, whose error passed the safety band of a good one before the series ended.
    Columns are screened a few at a time (see ``SCREEN_BLOCK_ELEMENTS``).
    """
    Y = np.asarray(Y, dtype=np.float64)
    if known is not None:
        return _screen_estimated(Y, m, params, known)
    return _screen_in_blocks(Y, m, params, _reachable_error(Y, m, params))


def _screen_in_blocks(Y: np.ndarray, m: int, params: np.ndarray, limit: np.ndarray, elements: int = SCREEN_BLOCK_ELEMENTS) -> np.ndarray:
    cols = max(1, elements // max(1, params.shape[0]))
    return np.concatenate([_screen_columns(Y[:, i : i + cols], m, params, limit[i : i + cols]) for i in range(0, Y.shape[1], cols)])


def _reachable_error(Y: np.ndarray, m: int, params: np.ndarray) -> np.ndarray:
    """An error per column, with the safety band, that some candidate keeps within: the best of a few, then of those around it."""
    some = params[::SPREAD]
    found = _screen_columns(Y, m, some)
    found = np.where(np.isfinite(found), found, np.inf)
    best = np.unique(some[found.argmin(axis=1)], axis=0)
    around = params[(np.abs(params[:, None] - best).max(axis=2) <= AROUND).any(axis=1)]
    closer = _screen_columns(Y, m, around)
    least = np.minimum(found.min(axis=1), np.where(np.isfinite(closer), closer, np.inf).min(axis=1))
    return _with_band(least, Y)


def _with_band(least: np.ndarray, Y: np.ndarray) -> np.ndarray:
    return least * (1.0 + 2 * SCREEN_BAND) + 2 * SCREEN_ABS * len(Y) * Y.var(axis=0)


def _screen_columns(Y: np.ndarray, m: int, params: np.ndarray, limit: np.ndarray | None = None) -> np.ndarray:
    """Errors as of ``screen``; candidates above ``limit`` in all columns are left out from then on."""
    T, F = Y.shape
    mu = Y.mean(axis=0)
    sd = Y.std(axis=0)
    sd = np.where(sd > 0, sd, 1.0)
    Z = ((Y - mu) / sd).astype(np.float32)
    l0, b0, s0 = start_values(Z.astype(np.float64), m)
    C = params.shape[0]
    # Error-correction form of the same recursion (fewer array operations per step):
    # l' = l + b + A e,  b' = b + A B e,  s' = s + G (1 - A) e.
    a = params[:, 0]
    A = a.astype(np.float32)[None, :]
    AB = (a * params[:, 1]).astype(np.float32)[None, :]
    GA = (params[:, 2] * (1.0 - a)).astype(np.float32)[None, :]
    level = np.repeat(l0.astype(np.float32)[:, None], C, axis=1)
    trend = np.repeat(b0.astype(np.float32)[:, None], C, axis=1)
    season = np.repeat(s0.astype(np.float32)[:, :, None], C, axis=2)
    sse = np.zeros((F, C), dtype=np.float64)
    acc = np.zeros((F, C), dtype=np.float32)
    e = np.empty((F, C), dtype=np.float32)
    tmp = np.empty((F, C), dtype=np.float32)
    left = np.arange(C)
    with np.errstate(over="ignore", invalid="ignore"):
        for t in range(m, T):
            s_old = season[t % m]
            np.add(level, trend, out=level)
            np.add(level, s_old, out=e)
            np.subtract(Z[t][:, None], e, out=e)
            np.multiply(e, e, out=tmp)
            acc += tmp
            np.multiply(A, e, out=tmp)
            level += tmp
            np.multiply(AB, e, out=tmp)
            trend += tmp
            np.multiply(GA, e, out=tmp)
            s_old += tmp
            if (t - m) % 64 == 63:
                # Flush the float32 partial sum into the float64 total to bound rounding growth.
                sse += acc
                acc.fill(0.0)
                if limit is None:
                    continue
                # Errors that overflowed to NaN are within no limit.
                able = (sse * (sd[:, None] ** 2) <= limit[:, None]).any(axis=0)
                if np.count_nonzero(able) < 0.8 * len(left):
                    left, A, AB, GA, level, trend, season, sse, acc = (
                        np.compress(able, x, axis=-1) for x in (left, A, AB, GA, level, trend, season, sse, acc)
                    )
                    e, tmp = np.empty_like(level), np.empty_like(level)
                    if not len(left):
                        break
    out = np.full((F, C), np.inf)
    out[:, left] = (sse + acc) * (sd[:, None] ** 2)
    return out


# Relative band around the screened minimum inside which candidates are re-scored exactly, and an
# absolute allowance (per point, on the standardised scale) covering float32 rounding.
SCREEN_BAND = 1e-2
SCREEN_ABS = 1e-4
# Bands wider than this are re-scored one column at a time.
WIDE_BAND = 512
# Columns re-scored in one pass, which bounds its memory.
RESCORE_COLUMNS = 32


def first_of_least(sse: np.ndarray, tie: float = 0.0) -> tuple[np.ndarray, np.ndarray]:
    """The earliest candidate of each column whose exact error is the least, or up to ``tie`` above it, and that error.

    The index is -1 and the error infinite where no error is finite.
    """
    sse = np.where(np.isfinite(sse), sse, np.inf)
    least = sse.min(axis=1, keepdims=True)
    with np.errstate(invalid="ignore"):
        idx = np.argmax(sse <= least + tie * np.maximum(1.0, least), axis=1)
    return np.where(np.isfinite(least[:, 0]), idx, -1), sse[np.arange(len(sse)), idx]


def best_on_grid(Y: np.ndarray, m: int, params: np.ndarray, use_screen: bool, tie: float = 0.0, ends: np.ndarray | None = None, known: Estimates | None = None):
    """Index of the exact-minimum candidate per column, ties to the earliest candidate.

    Errors up to ``tie`` above the least, absolute or relative, count as ties where every candidate is scored exactly.

    Returns ``(best_index (F,), best_sse (F,))``; ``best_index`` is -1 where no error is finite.
    """
    Y = np.asarray(Y, dtype=np.float64)
    if not use_screen:
        return first_of_least(run(Y, m, params, ends)[0], tie)
    T, F = Y.shape
    idx = np.full(F, -1, dtype=np.int64)
    best = np.full(F, np.inf)
    approx = screen(Y, m, params, known)
    sd = Y.std(axis=0)
    bands = []
    for f in range(F):
        a = np.where(np.isfinite(approx[f]), approx[f], np.inf)
        lo = np.min(a)
        if not np.isfinite(lo):
            bands.append(np.arange(params.shape[0]))
        else:
            allowance = SCREEN_ABS * T * max(float(sd[f]) ** 2, 1e-300)
            bands.append(np.nonzero(a <= lo * (1.0 + SCREEN_BAND) + allowance)[0])
    # Re-score the bands exactly: ordinary (narrow) bands together in one pass, padded with their first
    # candidate; a very wide band (a flat series ties everywhere) on its own, so it pads no other column.
    wide = [f for f in range(F) if len(bands[f]) > WIDE_BAND]
    narrow = [f for f in range(F) if len(bands[f]) <= WIDE_BAND]
    groups = [narrow[i : i + RESCORE_COLUMNS] for i in range(0, len(narrow), RESCORE_COLUMNS)]
    groups += [[f] for f in wide]
    for cols in groups:
        width = max(len(bands[f]) for f in cols)
        padded = np.stack([np.concatenate([bands[f], np.full(width - len(bands[f]), bands[f][0])]) for f in cols])
        sse, *_ = run(Y[:, cols], m, params[padded])
        sse = np.where(np.isfinite(sse), sse, np.inf)
        for i, f in enumerate(cols):
            s = sse[i, : len(bands[f])]
            if np.min(s) < np.inf:
                k = int(np.argmin(s))
                idx[f] = int(bands[f][k])
                best[f] = s[k]
    return idx, best


def training_sse(Y: np.ndarray, m: int, params: np.ndarray) -> np.ndarray:
    """Float64 training error of each column at each candidate (``params`` ``(F, C, 3)``), only.

    Uses the error-correction form of the recursion (fewer operations per step than ``run``). It
    equals ``run``'s error up to rounding, which is enough to compare candidates. Reported
    states are always recomputed by ``run``.
    """
    Y = np.asarray(Y, dtype=np.float64)
    T, F = Y.shape
    A = np.ascontiguousarray(params[..., 0])
    AB = A * params[..., 1]
    GA = params[..., 2] * (1.0 - A)
    C = A.shape[1]
    l0, b0, s0 = start_values(Y, m)
    level = np.repeat(l0[:, None], C, axis=1)
    trend = np.repeat(b0[:, None], C, axis=1)
    season = np.repeat(s0[:, :, None], C, axis=2)
    sse = np.zeros((F, C))
    e = np.empty((F, C))
    tmp = np.empty((F, C))
    with np.errstate(over="ignore", invalid="ignore"):
        for t in range(m, T):
            s_old = season[t % m]
            level += trend
            np.add(level, s_old, out=e)
            np.subtract(Y[t][:, None], e, out=e)
            np.multiply(e, e, out=tmp)
            sse += tmp
            np.multiply(A, e, out=tmp)
            level += tmp
            np.multiply(AB, e, out=tmp)
            trend += tmp
            np.multiply(GA, e, out=tmp)
            s_old += tmp
    return sse


def refine(Y: np.ndarray, m: int, start: np.ndarray, start_sse: np.ndarray, step: float, rounds: int):
    """Shrinking local search in [0, 1]^3 around ``start`` (``(F, 3)``); only lower errors are taken.

    Candidates are compared by ``training_sse``; ``start_sse`` is kept for columns never improved.
    """
    Y = np.asarray(Y, dtype=np.float64)
    F = Y.shape[1]
    cur = start.copy()
    cur_sse = training_sse(Y, m, cur[:, None, :])[:, 0]
    cur_sse = np.where(np.isfinite(cur_sse), cur_sse, np.inf)
    improved = np.zeros(F, dtype=bool)
    offsets = grid([-1.0, 0.0, 1.0])
    h = step
    for _ in range(rounds):
        cand = np.clip(cur[:, None, :] + h * offsets[None, :, :], 0.0, 1.0)  # (F, 27, 3)
        sse = training_sse(Y, m, cand)
        sse = np.where(np.isfinite(sse), sse, np.inf)
        k = np.argmin(sse, axis=1)
        new = sse[np.arange(F), k]
        better = new < cur_sse
        cur[better] = cand[np.arange(F), k][better]
        cur_sse[better] = new[better]
        improved |= better
        h /= 2.0
    return cur, np.where(improved, cur_sse, start_sse)


def fit(Y: np.ndarray, m: int, params: np.ndarray, refine_rounds: int = 0, refine_step: float = 0.025, tie: float = 0.0, ends=None, known: Estimates | None = None):
    """Fit each column of ``Y`` (``(T, F)``, no missing values, ``T >= 2m``).

    On a small grid without refinement, columns may have unequal lengths ``ends`` (see ``run``).

    Returns a dict of arrays over columns: ``ok`` (a finite fit exists), ``alpha``, ``beta``, ``gamma``,
    ``sse``, ``level``, ``trend`` and ``season`` (``(F, m)``), all at the returned parameters.
    """
    Y = np.asarray(Y, dtype=np.float64)
    F = Y.shape[1]
    use_screen = params.shape[0] > 64
    if ends is not None and (use_screen or refine_rounds):
        raise ValueError("series of unequal length are only fitted on a small grid, without refinement")
    every = None
    if use_screen or refine_rounds:
        idx, best = best_on_grid(Y, m, params, use_screen, tie, ends, known)
    else:
        every = run(Y, m, params, ends)
        idx, best = first_of_least(every[0], tie)
    ok = idx >= 0
    chosen = np.zeros((F, 3))
    chosen[ok] = params[idx[ok]]
    if refine_rounds and ok.any():
        on_grid = chosen.copy()
        chosen[ok], best[ok] = refine(Y[:, ok], m, chosen[ok], best[ok], refine_step, refine_rounds)
        # The search compares rounded errors; keep the grid's choice where the exact error isn't lower.
        worse = ~(run(Y, m, chosen[:, None, :])[0][:, 0] < run(Y, m, on_grid[:, None, :])[0][:, 0])
        chosen[worse] = on_grid[worse]
    if every is None:
        every = run(Y, m, chosen[:, None, :], ends)
        idx = np.zeros(F, dtype=np.int64)
    # The final states of the chosen candidate.
    sse, level, trend, season = (x[np.arange(F), idx] for x in every)
    out = {
        "ok": ok & np.isfinite(sse),
        "alpha": chosen[:, 0],
        "beta": chosen[:, 1],
        "gamma": chosen[:, 2],
        "sse": sse,
        "level": level,
        "trend": trend,
        "season": season,
    }
    return out


def forecast(level: np.ndarray, trend: np.ndarray, season: np.ndarray, horizon: int) -> np.ndarray:
    """``(F, H)`` forecasts from final states; ``season`` is ``(F, m)`` in time order."""
    m = season.shape[1]
    h = np.arange(1, horizon + 1)
    return level[:, None] + h[None, :] * trend[:, None] + season[:, (h - 1) % m]
