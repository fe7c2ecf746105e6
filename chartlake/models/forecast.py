"""Daily visit forecasts: a per-facility baseline level times a seasonal factor shared by all facilities.

Seasonality is a Poisson regression on day of week and time of year. Facilities are pooled because
small sites have too few visits to estimate it on their own. The full history is used: older days are
exponentially down-weighted, and recent days are adjusted for late-arriving data by their expected completeness.
"""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A facility is forecast if it had a visit within this many days.
ACTIVE_WINDOW_DAYS = 364
HALF_LIFE_DAYS = 364

# Visits with a longer ingestion lag still count, but are not used to infer when their facility opened.
MAX_CREDIBLE_LAG_DAYS = 364

# Shrinks calendar effects towards zero; it matters only when there are few visits.
_RIDGE_PENALTY = 10.0


def forecast_visits(history: DataFrame, start: date, horizon_days: int) -> DataFrame:
    """Return a daily `forecast` for `horizon_days` days from `start`, for each facility with visits in the previous 364 days.

    `history` has `facility`, `day`, `lag` (ingestion lag in days) and `visits`. It is scanned several times.
    """
    past = history.withColumn("age", F.datediff(F.lit(start), "day")).where(
        F.col("age") > 0
    )
    is_credible = F.col("lag") <= MAX_CREDIBLE_LAG_DAYS
    # Each collect in this function returns at most one value per calendar day, so driver memory stays small.
    visits_by_age, visits_by_lag = (
        dict(past.where(is_credible).groupBy(key).sum("visits").collect())
        for key in ("age", "lag")
    )
    ages = np.arange(1, max(visits_by_age, default=1) + 1)
    lag_counts = np.bincount(
        np.clip([0, *visits_by_lag], 0, None),
        [1e-9, *visits_by_lag.values()],
        len(ages),
    )
    completeness = lag_counts.cumsum()[: len(ages)] / lag_counts.sum()
    decay = 0.5 ** (ages / HALF_LIFE_DAYS)
    day_weights = decay * completeness

    # Estimate a facility's opening date as one mean inter-visit interval before its first visit.
    first_visit_age = F.max(F.when(is_credible, F.col("age")))
    n_visits = F.sum("visits")
    open_days = F.least(
        F.round(F.try_divide(first_visit_age * n_visits, n_visits - 1)),
        F.lit(len(ages)),
    ).cast("int")
    decayed_visits = F.sum(F.col("visits") * F.pow(0.5, F.col("age") / HALF_LIFE_DAYS))
    facilities = past.groupBy("facility").agg(
        open_days.alias("open"),
        decayed_visits.alias("faded"),
        F.min("age").alias("idle"),
    )

    # A day's exposure includes only the facilities open on that day, so that openings are not mistaken for seasonality.
    visits_by_open_days = dict(facilities.groupBy("open").sum("faded").collect())
    cohort_rates = (
        np.array([visits_by_open_days.get(age, 0.0) for age in ages.tolist()])
        / day_weights.cumsum()
    )
    visits = np.array([visits_by_age.get(age, 0) for age in ages.tolist()])
    coefs = _fit_poisson_regression(
        _build_calendar_features(start, -ages),
        decay * visits,
        day_weights * cohort_rates[::-1].cumsum()[::-1],
    )
    exposure = np.cumsum(
        day_weights * np.exp(_build_calendar_features(start, -ages) @ coefs)
    )
    seasonality = np.exp(
        _build_calendar_features(start, np.arange(horizon_days)) @ coefs
    )

    level = F.col("faded") / F.element_at(F.lit(exposure.tolist()), F.col("open"))
    active = facilities.where(F.col("idle") <= ACTIVE_WINDOW_DAYS).withColumn(
        "level", level
    )
    exploded = active.select(
        "facility",
        "level",
        F.posexplode(F.lit(seasonality.tolist())).alias("offset", "share"),
    )
    forecast = F.round(F.col("level") * F.col("share"), 6)
    return exploded.select(
        "facility",
        F.date_add(F.lit(start), F.col("offset")).alias("day"),
        forecast.alias("forecast"),
    )


def _build_calendar_features(start: date, offsets: np.ndarray) -> np.ndarray:
    """Build a design matrix with one row per day: an intercept, one-hot weekday, and annual Fourier terms."""
    days = [start + timedelta(days=int(offset)) for offset in offsets]
    weekdays = np.eye(7)[[day.weekday() for day in days]]
    angles = 2 * np.pi * np.array([day.toordinal() for day in days]) / 365.25
    return np.column_stack(
        [np.ones(len(days)), weekdays, np.sin(angles), np.cos(angles)]
    )


def _fit_poisson_regression(
    features: np.ndarray, visits: np.ndarray, exposure: np.ndarray
) -> np.ndarray:
    """Fit a ridge-penalised Poisson regression by Newton's method, capping the step size to avoid overshooting.

    With less than a year of history, annual seasonality is indistinguishable from trend, so its terms are zeroed.
    """
    coefs = np.zeros(features.shape[1])
    if not visits.any():
        return coefs
    if len(visits) < 364:
        features = np.column_stack([features[:, :-2], np.zeros((len(features), 2))])
    coefs[0] = np.log(visits.sum() / exposure.sum())
    penalty = np.diag([0.0] + [_RIDGE_PENALTY] * (len(coefs) - 1))
    for _ in range(100):
        rates = exposure * np.exp(features @ coefs)
        step = np.linalg.solve(
            features.T * rates @ features + penalty,
            features.T @ (visits - rates) - penalty @ coefs,
        )
        coefs += step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-10:
            break
    return coefs
