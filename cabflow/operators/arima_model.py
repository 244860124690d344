"""ARIMA(p, d, q) for many series at once in NumPy: order choice, estimation, forecast.

This is the kernel that :mod:`cabflow.operators.arima` runs on batches of
series; Spark spreads the batches. Only NumPy is used, so the module ships to
Python workers by value.

Method, after Hyndman and Khandakar (2008):

1. ``d``: difference while a KPSS level-stationarity test (Kwiatkowski et al.,
   1992) rejects at 5%, up to ``max_d``.
2. Every ``(p, q)`` within the bounds, with and without a constant, is fitted
   by conditional sum of squares, starting from Hannan-Rissanen (1982)
   estimates and refined by damped Gauss-Newton. All candidates are scored on
   the same observations; only stationary and invertible models are admitted.
3. The lowest AIC wins, ties going to fewer parameters. The winner is fitted
   again on all observations that its order allows.
4. Forecasts run the recursion with future shocks at zero and undo the
   differencing. Their error variance follows from the model's impulse weights.

All candidates of all series of a batch are one stack of problems with the same
parameters ``(mean, ar..., ma...)``, of which each candidate leaves some at
zero. Series of different lengths are padded in front. Recursions over time
run as a few multiplications by polynomials (see :func:`recurse`), so no loop
visits single days.
"""

import numpy as np

# 5% critical value of the KPSS level-stationarity statistic.
KPSS_CRITICAL_5PCT = 0.463
# Series fitted together; bounds the memory of a task.
BATCH = 64
MAX_ROUNDS = 500


def _lag(x: np.ndarray, k: int) -> np.ndarray:
    """``x`` moved ``k`` steps later, with zeros in front."""
    out = np.zeros_like(x)
    if k < x.shape[-1]:
        out[..., k:] = x[..., : x.shape[-1] - k]
    return out


def recurse(u: np.ndarray, coefs: np.ndarray) -> np.ndarray:
    """``v`` with ``v_t = u_t + coefs_1 v_(t-1) + coefs_2 v_(t-2) + ...`` along the last axis.

    ``v`` is ``u`` divided by the polynomial ``P(z) = 1 - coefs_1 z - ...``. Multiplying both by
    ``P(-z)`` leaves only even powers below, so each step doubles the distance that the recursion reaches back.
    """
    m, n, step = coefs.shape[1], u.shape[-1], 1
    poly = np.concatenate([np.ones((len(coefs), 1)), -coefs], axis=1)
    wide = (len(coefs),) + (1,) * (u.ndim - 1)
    while step < n and np.abs(poly[:, 1:]).max(initial=0.0) > 1e-18:
        mirrored, before = poly * (-1.0) ** np.arange(m + 1), u
        u = before.copy()
        for k in range(1, min(m, (n - 1) // step) + 1):
            u[..., k * step :] += mirrored[:, k].reshape(wide) * before[..., : n - k * step]
        product = np.zeros((len(poly), 2 * m + 1))
        for i in range(m + 1):
            product[:, i : i + m + 1] += poly[:, i : i + 1] * mirrored
        poly = product[:, ::2]
        step *= 2
    return u


def is_stable(coefs: np.ndarray) -> np.ndarray:
    """Whether ``1 - coefs_1 z - ...`` has all roots outside the unit circle: every partial autocorrelation is below 1."""
    c, stable = coefs.copy(), np.ones(len(coefs), bool)
    for k in range(coefs.shape[1], 0, -1):
        last = c[:, k - 1 : k]
        stable &= np.abs(last[:, 0]) < 1.0 - 1e-6
        safe = np.where(np.abs(last) < 1.0 - 1e-6, last, 0.0)
        c = (c[:, : k - 1] + safe * c[:, : k - 1][:, ::-1]) / (1.0 - safe**2)
    return stable


def kpss_level_statistic(y: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """KPSS statistic for level stationarity of every row, Bartlett long-run variance."""
    n = seen.sum(1)
    e = np.where(seen, y - (y * seen).sum(1, keepdims=True) / n[:, None], 0.0)
    lags = (3 * np.sqrt(n) / 13).astype(int)
    variance = (e * e).sum(1)
    for k in range(1, lags.max(initial=0) + 1):
        variance += 2.0 * np.maximum(1.0 - k / (lags + 1.0), 0.0) * (e * _lag(e, k)).sum(1)
    level = (np.cumsum(e, 1) ** 2 * seen).sum(1)
    return np.where(variance > 0, level / np.where(variance > 0, n * variance, 1.0), 0.0)


def _least_squares(columns: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Coefficients for every problem of a stack; columns of zeros get 0."""
    a = columns @ columns.transpose(0, 2, 1)
    diagonal = np.einsum("mkk->mk", a)
    diagonal += 1e-10 * diagonal.max(1, keepdims=True, initial=0.0) + (diagonal == 0)
    return np.linalg.solve(a, columns @ target[:, :, None])[:, :, 0]


class Problems:
    """A stack of models to fit: differenced series, their days, and the parameters that are free."""

    def __init__(self, w: np.ndarray, seen: np.ndarray, free: np.ndarray, skip: np.ndarray, p: int) -> None:
        self.w, self.seen, self.free, self.p = w, seen, free, p
        self.place = np.cumsum(seen, 1)
        self.counted = self.place > skip[:, None]

    def of(self, rows: np.ndarray) -> "Problems":
        part = object.__new__(Problems)
        part.p = self.p
        for name in ("w", "seen", "free", "place", "counted"):
            setattr(part, name, getattr(self, name)[rows])
        return part

    def start(self) -> np.ndarray:
        """First estimates: a long autoregression gives the shocks, then least squares."""
        n = self.seen.sum(1)
        mean = np.where(self.free[:, 0], (self.w * self.seen).sum(1) / np.maximum(n, 1), 0.0)
        x = np.where(self.seen, self.w - mean[:, None], 0.0)
        reach = np.clip(n // 4, 1, 10)
        late = self.place > reach[:, None]
        lags = np.stack([_lag(x, k) * (late & (k <= reach)[:, None]) for k in range(1, 11)], 1)
        shocks = np.where(late, x, 0.0) - np.einsum("mk,mkt->mt", _least_squares(lags, x * late), lags)
        q = self.free.shape[1] - 1 - self.p
        both = np.stack([*(_lag(x, k) for k in range(1, self.p + 1)), *(_lag(shocks, k) for k in range(1, q + 1))] or [np.zeros_like(x)], 1)
        both = both * late[:, None] * (self.free[:, 1:, None] if both.shape[1] == self.free.shape[1] - 1 else 0)
        found = _least_squares(both, x * late)[:, : self.free.shape[1] - 1] * self.free[:, 1:]
        for part, sign in ((found[:, : self.p], 1), (found[:, self.p :], -1)):
            while not (good := is_stable(sign * part)).all():
                part[~good] *= 0.5
        return np.concatenate([mean[:, None], found], 1)

    def shocks(self, params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Series less its mean, and the one-step errors; errors before the counted days are zero."""
        x = np.where(self.seen, self.w - params[:, :1], 0.0)
        u = x - sum((params[:, k : k + 1] * _lag(x, k) for k in range(1, self.p + 1)), np.zeros_like(x))
        return x, recurse(np.where(self.counted, u, 0.0), -params[:, self.p + 1 :])

    def slopes(self, params: np.ndarray, x: np.ndarray, e: np.ndarray) -> np.ndarray:
        """Derivative of the errors by each parameter."""
        level = (params[:, 1 : self.p + 1].sum(1, keepdims=True) - 1.0) * self.counted
        ar = [-_lag(x, k) * self.counted for k in range(1, self.p + 1)]
        ma = [-_lag(e, k) for k in range(1, params.shape[1] - self.p)]
        return recurse(np.stack([level, *ar, *ma], 1), -params[:, self.p + 1 :]) * self.free[:, :, None]

    def admitted(self, params: np.ndarray) -> np.ndarray:
        return is_stable(params[:, 1 : self.p + 1]) & is_stable(-params[:, self.p + 1 :])

    def refine(self, params: np.ndarray, tolerance: float = 1e-9) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Least sum of squared errors by damped Gauss-Newton: parameters, sums and which problems came to an end."""
        params = params.copy()
        sums = (self.shocks(params)[1] ** 2).sum(1)
        damping, rows = np.full(len(params), 1e-3), np.arange(len(params))
        for _ in range(MAX_ROUNDS):
            if not len(rows):
                break
            part, now = self.of(rows), params[rows]
            x, e = part.shocks(now)
            slopes = part.slopes(now, x, e)
            a = slopes @ slopes.transpose(0, 2, 1)
            diagonal = np.einsum("mkk->mk", a)
            diagonal += damping[rows, None] * (diagonal + 1e-12) + ~part.free + 1e-300
            step = -np.linalg.solve(a, slopes @ e[:, :, None])[:, :, 0]
            trial = now + step
            fits = part.admitted(trial)
            trial[~fits] = now[~fits]
            new = (part.shocks(trial)[1] ** 2).sum(1)
            better = fits & (new <= sums[rows])
            gain = sums[rows] - new
            ended = fits & (np.abs(gain) <= tolerance * sums[rows]) | (np.abs(step).max(1) < 1e-10) | (damping[rows] > 1e8)
            params[rows[better]], sums[rows[better]] = trial[better], new[better]
            damping[rows] = np.where(better, np.maximum(damping[rows] / 10, 1e-12), damping[rows] * 10)
            rows = rows[~ended]
        return params, sums, ~np.isin(np.arange(len(params)), rows)


def term_names(p: int, q: int, const: bool) -> list[str]:
    return (["constant"] if const else []) + [f"ar{i}" for i in range(1, p + 1)] + [f"ma{j}" for j in range(1, q + 1)]


def _free(orders: list[tuple[int, int, int]], max_p: int, max_q: int) -> np.ndarray:
    return np.array([[bool(c), *(k < p for k in range(max_p)), *(k < q for k in range(max_q))] for p, q, c in orders])


def _forecast(problems: Problems, params: np.ndarray, variance: np.ndarray, levels: list[np.ndarray], d: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Point forecasts and the standard deviations of their errors for ``steps`` days."""
    p = problems.p
    x, e = problems.shocks(params)
    ar, ma = params[:, 1 : p + 1], params[:, p + 1 :]
    known, weights = np.zeros((len(x), steps)), np.zeros((len(x), steps))
    weights[:, 0] = 1.0
    for past, coefs in ((x, ar), (e, ma)):
        for k in range(1, coefs.shape[1] + 1):
            for h in range(min(k, steps)):
                known[:, h] += coefs[:, k - 1] * past[:, past.shape[1] + h - k]
    for k in range(1, min(ma.shape[1], steps - 1) + 1):
        weights[:, k] += ma[:, k - 1]
    values, weights = recurse(known, ar) + params[:, :1], recurse(weights, ar)
    for level in range(len(levels), 0, -1):
        summed = (d >= level)[:, None]
        values = np.where(summed, levels[level - 1][:, None] + np.cumsum(values, 1), values)
        weights = np.where(summed, np.cumsum(weights, 1), weights)
    return values, np.sqrt(variance[:, None] * np.cumsum(weights**2, 1))


def _fit_stack(y: np.ndarray, seen: np.ndarray, orders, max_d: int, steps: int, given_d: int | None = None) -> list[dict]:
    """Choose among ``orders`` for every series of a stack, fit and forecast it."""
    max_p, max_q = max(o[0] for o in orders), max(o[1] for o in orders)
    w, levels, d = y, [], np.zeros(len(y), int)
    for _ in range(max_d if given_d is None else given_d):
        uneven = np.ptp(np.where(seen, w, w[:, -1:]), axis=1) > 0
        again = (d == len(levels)) & (seen.sum(1) > 3) & uneven & (kpss_level_statistic(w, seen) > KPSS_CRITICAL_5PCT) if given_d is None else np.ones(len(y), bool)
        levels.append(w[:, -1].copy())
        later = seen & _lag(seen, 1)
        w, seen = np.where(again[:, None], np.where(later, w - _lag(w, 1), 0.0), w), np.where(again[:, None], later, seen)
        d += again
    orders = sorted(orders, key=sum)
    free, count, n_orders = _free(orders, max_p, max_q), len(y), len(orders)
    every = Problems(np.repeat(w, n_orders, 0), np.repeat(seen, n_orders, 0), np.tile(free, (count, 1)), np.full(count * n_orders, max_p), max_p)
    params, sums, _ = every.refine(every.start(), tolerance=1e-6)
    n, k = every.counted.sum(1), every.free.sum(1)
    aic = n * np.log(np.maximum(sums / np.maximum(n, 1), 1e-300)) + 2.0 * (k + 1)
    scores = np.where(n >= k + 2, np.round(aic, 9), np.inf).reshape(count, n_orders)
    best = scores.argmin(1)
    rows = np.arange(count) * n_orders + best
    last = Problems(w, seen, free[best], np.array([orders[b][0] for b in best]), max_p)
    fits = [last.refine(first) for first in (params[rows], last.start())]
    lower = fits[1][1] < fits[0][1]
    params, sums, ended = (np.where(lower.reshape(-1, *[1] * (a.ndim - 1)), b, a) for a, b in zip(*fits))
    variance = sums / np.maximum(last.counted.sum(1) - last.free.sum(1), 1)
    values, deviations = _forecast(last, params, variance, levels, d, steps)
    found = []
    for s, (p, q, const) in enumerate(orders[b] for b in best):
        if not np.isfinite(scores[s, best[s]]):
            found.append(None)
            continue
        found.append({
            "p": p, "d": int(d[s]), "q": q, "with_constant": bool(const), "terms": term_names(p, q, const), "coefficients": params[s, last.free[s]].tolist(),
            "sigma2": float(variance[s]), "aic": float(aic[rows[s]]), "status": "ok" if ended[s] else "not_converged",
            "forecast": values[s], "deviation": deviations[s],
        })
    return found


def _mean_model(level: float, deviation: float, status: str, steps: int) -> dict:
    return {
        "p": 0, "d": 0, "q": 0, "with_constant": True, "terms": ["constant"], "coefficients": [level], "sigma2": deviation**2, "aic": None,
        "status": status, "forecast": np.full(steps, level), "deviation": np.full(steps, deviation),
    }


def fit_many(series, max_p=2, max_d=1, max_q=2, horizon=1, orders=None, given_d=None) -> list[dict]:
    """Choose, fit and forecast every series; never raises for numeric series.

    Each result has ``p, d, q, with_constant, terms, coefficients, sigma2, aic,
    n_obs, status``, ``forecast`` (``horizon`` values) and ``deviation``, the standard deviation of each
    forecast's error. Missing days within a series are interpolated for the
    fit and keep their place; ``forecast`` starts after the last element, missing or not.
    ``status`` is ``ok``, ``not_converged``, ``constant``, ``too_short`` (forecast by the mean) or ``empty``.
    """
    orders = orders or [(p, q, c) for p in range(max_p + 1) for q in range(max_q + 1) for c in (0, 1)]
    results: list = [None] * len(series)
    cleaned, late, counts = {}, {}, {}
    for s, values in enumerate(series):
        values = np.asarray(values, float)
        known = np.flatnonzero(np.isfinite(values))
        counts[s], late[s] = len(known), len(values) - known[-1] - 1 if len(known) else 0
        if not len(known):
            results[s] = _mean_model(float("nan"), float("nan"), "empty", horizon)
        elif np.ptp(values[known]) == 0:
            results[s] = _mean_model(float(values[known[0]]), 0.0, "constant", horizon)
        else:
            cleaned[s] = np.interp(np.arange(known[0], known[-1] + 1), known, values[known])
    names = sorted(cleaned, key=lambda s: len(cleaned[s]))
    for first in range(0, len(names), BATCH):
        part = names[first : first + BATCH]
        longest = len(cleaned[part[-1]])
        y = np.stack([np.pad(cleaned[s], (longest - len(cleaned[s]), 0)) for s in part])
        seen = np.arange(longest) >= longest - np.array([[len(cleaned[s])] for s in part])
        with np.errstate(all="ignore"):
            fits = _fit_stack(y, seen, orders, max_d, horizon + max(late[s] for s in part), given_d)
        for s, fit in zip(part, fits):
            results[s] = fit or _mean_model(float(cleaned[s].mean()), float(cleaned[s].std()), "too_short", horizon + late[s])
            for name in ("forecast", "deviation"):
                results[s][name] = results[s][name][late[s] : late[s] + horizon]
    return [r | {"n_obs": counts[s], "forecast": r["forecast"].tolist(), "deviation": r["deviation"].tolist()} for s, r in enumerate(results)]


def auto_arima(y, max_p=2, max_d=1, max_q=2, horizon=1) -> dict:
    """:func:`fit_many` for one series."""
    return fit_many([y], max_p, max_d, max_q, horizon)[0]


def fit_fixed(y, p, d, q, with_constant, horizon=1) -> dict:
    """Fit one given order, without selection."""
    return fit_many([y], horizon=horizon, orders=[(p, q, int(with_constant))], given_d=d)[0]


def fit_batches(batches, key_columns, values_column, **options):
    """``mapInPandas`` body: each input row holds one whole series as an array.

    ``key_columns`` are copied to the output unchanged (keys and any columns
    carried along with the series).
    """
    import pandas as pd

    for rows in batches:
        fits = pd.DataFrame(fit_many(rows[values_column].tolist(), **options), columns=MODEL_COLUMNS)
        yield pd.concat([rows[list(key_columns)].reset_index(drop=True), fits], axis=1)


MODEL_COLUMNS = [
    "p", "d", "q", "with_constant", "terms", "coefficients", "sigma2", "aic", "n_obs", "status", "forecast", "deviation",
]
