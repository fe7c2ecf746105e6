"""Risk of an emergency visit or inpatient stay, predicted by logistic regression on a patient's last year of records."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.entities import ACUTE_CODES
from chartlake.functions.cells import to_date, to_reading, to_time
from chartlake.functions.times import age_in_years, landed_before, start_of_day
from chartlake.sources.scratch import materialize

VITALS = (
    "bmi",
    "resp_rate",
    "pain_score",
    "hemoglobin",
    "urea_nitrogen",
    "heart_rate",
    "systolic_bp",
)
VISIT_COUNTS = ("visits", "acute_visits", "urgent_visits")
FEATURES = ("age", *VISIT_COUNTS, *VITALS)

LOOKBACK_WINDOW = timedelta(days=365)


@dataclass(frozen=True)
class Records:
    """The three raw input tables, with missing values as null."""

    patients: DataFrame
    observations: DataFrame
    encounters: DataFrame

    def known_on(self, day: date) -> "Records":
        """Return a point-in-time snapshot with only the rows that landed before `day`."""
        has_landed = landed_before(day)
        return Records(
            self.patients.where(has_landed),
            self.observations.where(has_landed),
            self.encounters.where(has_landed),
        )


def predict_acute_risk(records: Records, cutoff: date, horizon: timedelta) -> DataFrame:
    """Predict the `probability` of an acute visit within `horizon` of `cutoff` for each patient key known at the cutoff.

    The model is trained on features as of one horizon earlier, whose outcomes are known at the
    cutoff. Rows that landed after the cutoff are excluded to prevent data leakage.
    """
    snapshot = records.known_on(cutoff)
    train_cutoff = cutoff - horizon
    train_df = materialize(
        with_outcome(
            features(snapshot, train_cutoff), snapshot.encounters, train_cutoff, cutoff
        )
    )
    summary = train_df.agg(
        F.count("*").alias("rows"),
        F.count_if("actual").alias("events"),
        *(F.avg(name).alias(name) for name in FEATURES),
    ).first()

    scoring_df = features(snapshot, cutoff)
    if summary.events in (0, summary.rows):
        return scoring_df.select(
            "patient",
            F.lit((summary.events + 0.5) / (summary.rows + 1)).alias("probability"),
        )

    # Impute missing features with the training mean.
    imputed_cols = (F.coalesce(name, F.lit(summary[name] or 0.0)) for name in FEATURES)
    feature_vector = array_to_vector(F.array(*imputed_cols)).alias("features")
    estimator = LogisticRegression(
        regParam=max(1e-3, 20 / summary.rows), maxIter=50, tol=1e-5
    )
    model = estimator.fit(
        train_df.select(feature_vector, F.col("actual").cast("double").alias("label"))
    )

    # Score from the coefficients: the model references its session, which is not serializable once it has observed a query.
    terms = F.zip_with(
        vector_to_array(feature_vector),
        F.lit(model.coefficients.toArray().tolist()),
        lambda x, w: x * w,
    )
    log_odds = F.aggregate(terms, F.lit(model.intercept), lambda acc, x: acc + x)
    return scoring_df.select(
        "patient", F.round(1 / (1 + F.exp(-log_odds)), 6).alias("probability")
    )


def features(records: Records, as_of: date) -> DataFrame:
    """Build one feature row per patient key from the records that landed before `as_of`. Counts and vitals are log-scaled."""
    snapshot = records.known_on(as_of)
    birthdate = F.when(
        to_date("birthdate").between(date(1900, 1, 2), as_of), to_date("birthdate")
    )
    age = age_in_years(F.max(birthdate), as_of).cast("double")
    ages = (
        snapshot.patients.dropna(subset="patient")
        .groupBy("patient")
        .agg(age.alias("age"))
    )

    is_recent = ~landed_before(as_of - LOOKBACK_WINDOW)
    code = F.lower("code")
    visit_filters = (F.lit(True), code.isin(*ACUTE_CODES), code == "urgent")
    visits = (
        snapshot.encounters.where(is_recent)
        .select("patient", "id", "code")
        .distinct()
        .groupBy("patient")
        .agg(
            *(
                F.log1p(F.count_if(condition)).alias(name)
                for name, condition in zip(VISIT_COUNTS, visit_filters)
            )
        )
    )
    log_readings = snapshot.observations.where(is_recent).select(
        "patient", "code", F.log1p(to_reading("value")).alias("level")
    )
    vitals = log_readings.groupBy("patient").agg(
        *(
            F.avg(F.when(F.col("code") == name, F.col("level"))).alias(name)
            for name in VITALS
        )
    )
    return (
        ages.join(visits, "patient", "left")
        .join(vitals, "patient", "left")
        .fillna(0.0, list(VISIT_COUNTS))
    )


def with_outcome(
    patients: DataFrame, encounters: DataFrame, start: date, end: date
) -> DataFrame:
    """Add the label `actual`: whether the patient key has an acute visit that started in [`start`, `end`)."""
    started_at = to_time("started_at")
    in_period = (started_at >= start_of_day(start)) & (started_at < start_of_day(end))
    acute_visits = encounters.where(F.col("code").isin(*ACUTE_CODES) & in_period)
    outcomes = acute_visits.select("patient", F.lit(True).alias("actual")).distinct()
    return patients.join(outcomes, "patient", "left").fillna({"actual": False})
