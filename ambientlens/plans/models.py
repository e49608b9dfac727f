"""Predictive and sampling jobs over the encounter population.

* :func:`denial_risk_model` - L1-regularised logistic regression predicting an
  initial claim denial from visit, coding, documentation and charge features;
  scores the held-out encounters.
* :func:`closure_delay_model` - survival regression of hours to close on provider,
  type, department and ambient use, learnt from closed and open encounters and
  applied to the open ones.
* :func:`ambient_adoption_forecast` - weekly ambient share per specialty
  extended a quarter ahead by a weighted least-squares trend.
* :func:`provider_adoption_clusters` - a mixture of adoption patterns over providers'
  weekly encounter counts after first use.
* :func:`stratified_chart_review_sample` - a reproducible sample per specialty
  and ambient flag.

Features are built with DataFrame aggregations at one row per encounter (or
provider) and written once to the session's shared checkpoint folder, so the
several passes of model fitting read them instead of recomputing the joins,
and a lost executor re-reads them.  The models are Spark ML estimators, which
train on the executors; only coefficients and scalar metrics reach the driver.

The denial model picks its regularisation on training rows that a model has not
seen, with the base rate among the candidates.  On data whose outcome the features
do not explain, it therefore returns the base rate instead of fitted noise.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import AFTSurvivalRegression, LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import expressions as X
from ..operators import billing, enrich
from ..session import checkpoint_dir
from .adoption import first_ambient_dates, provider_days
from .inputs import ReportInputs, as_job
from .quality import cpt_form

DENIAL_CATEGORICAL = ("encounter_type", "status", "visit_type_id", "specialty", "cpt_form")
DENIAL_NUMERIC = (
    "sde", "nas", "attr", "dxr", "note_count", "tx_lines", "tx_wrvu", "log_charge",
    "mapped_wrvu", "service_level", "closure_hours", "open",
)
CLOSURE_CATEGORICAL = ("provider", "encounter_type", "department")

# Day from which week numbers are counted (a Monday).
WEEK_EPOCH = "2000-01-03"


def materialize(df: DataFrame) -> DataFrame:
    """``df`` written to the session's shared checkpoint folder and read back."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def validation_part(key: str = "encounter_id", parts: int = 4, seed: int = 11):
    """True for about one row in ``parts``, chosen by a seeded hash of ``key``."""
    return F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(parts)) == 0


def encoding_stages(columns) -> tuple[list, list[str]]:
    """One string indexer over all ``columns`` (one pass) and a one-hot encoder."""
    indexed = [f"{c}_ix" for c in columns]
    encoded = [f"{c}_vec" for c in columns]
    return (
        [
            StringIndexer(inputCols=list(columns), outputCols=indexed, handleInvalid="keep"),
            OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        ],
        encoded,
    )


def encounter_features(inputs: ReportInputs) -> DataFrame:
    """Per cohort encounter: visit, coding, documentation and charge features (no billing-outcome data)."""
    t = inputs.t
    cohort = inputs.flagged_cohort(
        columns=("visit_type_id", "department_id", "checkin_time", "close_time", "los_cpt_code", "calculated_levels")
    )
    cohort = enrich.with_department(cohort, t.departments, columns=("specialty",))
    notes = billing.note_summary(t.notes).select("encounter_id", "note_count")
    lines = billing.distinct_transactions(
        t.transactions.where(F.col("encounter_id").isNotNull()).select(
            "transaction_id", "encounter_id", "work_rvu", "amount", "tx_type"
        )
    )
    charges = lines.groupBy("encounter_id").agg(
        F.count(F.lit(1)).alias("tx_lines"),
        F.coalesce(F.sum("work_rvu"), F.lit(0)).cast("double").alias("tx_wrvu"),
        F.coalesce(F.sum(F.when(F.col("tx_type") == 1, F.col("amount"))), F.lit(0)).cast("double").alias("charge_amount"),
    )
    df = cohort.join(notes, "encounter_id", "left").join(charges, "encounter_id", "left")
    hours = X.closure_hours("checkin_time", "close_time")
    return df.select(
        "encounter_id",
        F.col("encounter_type_code").cast("string").alias("encounter_type"),
        F.coalesce(F.col("appt_status_code").cast("string"), F.lit("none")).alias("status"),
        F.coalesce("visit_type_id", F.lit("none")).alias("visit_type_id"),
        F.coalesce("specialty", F.lit("none")).alias("specialty"),
        cpt_form("los_cpt_code").alias("cpt_form"),
        *[F.col(s).cast("double").alias(s) for s in X.SIGNALS],
        F.coalesce("note_count", F.lit(0)).cast("double").alias("note_count"),
        F.coalesce("tx_lines", F.lit(0)).cast("double").alias("tx_lines"),
        F.coalesce("tx_wrvu", F.lit(0.0)).alias("tx_wrvu"),
        F.log1p(F.greatest(F.coalesce("charge_amount", F.lit(0.0)), F.lit(0.0))).alias("log_charge"),
        F.coalesce(X.mapped_wrvu("los_cpt_code", inputs.cfg.wrvu_by_code).cast("double"), F.lit(0.0)).alias("mapped_wrvu"),
        billing.highest_service_level().cast("double").alias("service_level"),
        F.coalesce(hours.cast("double"), F.lit(-1.0)).alias("closure_hours"),
        hours.isNull().cast("double").alias("open"),
    )


def denial_examples(inputs: ReportInputs) -> DataFrame:
    """Cohort encounters named by some account, with features and the initial-denial label."""
    labels = inputs.initial_denials.select("encounter_id", F.col("initial_denial_flag").cast("int").alias("label"))
    return encounter_features(inputs).join(labels, "encounter_id", "inner")


#: With this L1 penalty no feature has a weight, which leaves the base rate.
BASE_RATE_PENALTY = 1e6


def fit_denial_model(train: DataFrame, penalties=(0.003, 0.01, 0.03), folds: int = 3) -> PipelineModel:
    """The denial model of ``train`` with the L1 penalty that predicts rows it has not seen best.

    Each penalty is judged by its log loss over ``folds`` parts of the rows, each predicted by a model of
    the others.  The base rate alone is a candidate too, and wins unless another one beats it on every part.
    """
    stages, encoded = encoding_stages(DENIAL_CATEGORICAL)
    assembler = VectorAssembler(inputCols=[*encoded, *DENIAL_NUMERIC], outputCol="features")
    prep = Pipeline(stages=[*stages, assembler]).fit(train)
    part = F.pmod(F.xxhash64("encounter_id", F.lit(11)), F.lit(folds)).cast("int")
    prepared = materialize(prep.transform(train).select("features", "label", part.alias("part")))

    def estimator(penalty: float) -> LogisticRegression:
        return LogisticRegression(featuresCol="features", labelCol="label", regParam=penalty, elasticNetParam=1.0, maxIter=100)

    def losses(penalty: float) -> list[float]:
        scored = None
        for fold in range(folds):
            unseen = estimator(penalty).fit(prepared.where(F.col("part") != fold)).transform(prepared.where(F.col("part") == fold))
            scored = unseen if scored is None else scored.union(unseen)
        chance = F.greatest(F.get(vector_to_array("probability"), F.col("label")), F.lit(1e-15))
        return [row[1] for row in scored.groupBy("part").agg(F.avg(-F.log(chance))).orderBy("part").collect()]

    found = {penalty: losses(penalty) for penalty in {*penalties, BASE_RATE_PENALTY}}
    base = found[BASE_RATE_PENALTY]
    better = [penalty for penalty, own in found.items() if all(a < b for a, b in zip(own, base, strict=True))]
    best = min(better, key=lambda penalty: sum(found[penalty]), default=BASE_RATE_PENALTY)
    return PipelineModel(stages=[prep, estimator(best).fit(prepared)])


def denial_risk_model(inputs: ReportInputs, holdout_mod: int = 5) -> DataFrame:
    """Held-out cohort encounters with a predicted probability of an initial denial.

    Examples are cohort encounters named by some account, labelled by the
    initial-denial flag; encounters whose id is divisible by ``holdout_mod``
    are held out for scoring and the rest train the model.  Without a denial
    and an encounter that has none to learn from, the score is the training denial rate.
    """
    data = materialize(denial_examples(inputs))
    held = (F.col("encounter_id") % holdout_mod) == 0
    train, test = data.where(~held), data.where(held)
    rate, lowest, highest = train.agg(F.avg("label"), F.min("label"), F.max("label")).first()
    if lowest == highest:
        return test.select("encounter_id", "label", F.lit(float(rate or 0.0)).alias("score"))
    score = vector_to_array("probability").getItem(1)
    return fit_denial_model(train).transform(test).select("encounter_id", "label", score.cast("double").alias("score"))


def closure_examples(inputs: ReportInputs, as_of: dt.date | None = None) -> DataFrame:
    """Strict-cohort encounters with provider, type, department, signals and hours to close.

    ``open_hours`` is how long an encounter has been open: until it closed, or until ``as_of`` (default the
    run date) when it is still open.  It is NULL where the times contradict each other.
    """
    cohort = inputs.flagged_cohort(strict=True, columns=("department_id", "checkin_time", "close_time"))
    until = F.coalesce("close_time", F.lit(as_of or inputs.cfg.end_date).cast("timestamp_ntz"))
    hours = X.closure_hours("checkin_time", until).cast("double")
    return cohort.select(
        "encounter_id",
        "visit_provider_id",
        "encounter_type_code",
        "department_id",
        "ambient_flag",
        F.coalesce("visit_provider_id", F.lit("none")).alias("provider"),
        F.col("encounter_type_code").cast("string").alias("encounter_type"),
        F.coalesce(F.col("department_id").cast("string"), F.lit("none")).alias("department"),
        *[F.col(s).cast("double").alias(f"{s}_x") for s in X.SIGNALS],
        F.when(hours >= 0, hours).alias("open_hours"),
        F.col("close_time").isNull().alias("is_open"),
    )


#: Hours are counted by clock hour, so an encounter closed within its first one has 0; it counts as half an hour.
SHORTEST_HOURS = 0.5


def closure_scores(closed: DataFrame, penalty: float = 0.1) -> PipelineModel:
    """Ridge regression of log hours to close, which gives each encounter a score ``expected``."""
    stages, encoded = encoding_stages(CLOSURE_CATEGORICAL)
    assembler = VectorAssembler(inputCols=[*encoded, *(f"{s}_x" for s in X.SIGNALS)], outputCol="features")
    ridge = LinearRegression(featuresCol="features", labelCol="log_hours", predictionCol="expected", regParam=penalty)
    return Pipeline(stages=[*stages, assembler, ridge]).fit(closed)


def fit_closure_model(rows: DataFrame) -> PipelineModel:
    """Weibull survival regression of the hours to close, learnt from closed and open encounters.

    ``rows`` are those of :func:`closure_examples`.  An open encounter says only that closing takes longer
    than its present age.  With many providers and departments the regression takes one score in their place,
    which a ridge regression over closed encounters gives; each half of the rows is scored by the other half,
    so a score that explains nothing gets no weight.
    """
    hours = F.greatest("open_hours", F.lit(SHORTEST_HOURS))
    rows = rows.where("open_hours IS NOT NULL").withColumn("hours", hours).withColumn("log_hours", F.log("hours"))
    half = validation_part(parts=2)
    scored = closure_scores(rows.where(~half & ~F.col("is_open"))).transform(rows.where(half)).unionByName(
        closure_scores(rows.where(half & ~F.col("is_open"))).transform(rows.where(~half))
    )
    score = VectorAssembler(inputCols=["expected"], outputCol="score")
    survival = AFTSurvivalRegression(featuresCol="score", labelCol="hours", censorCol="closed", predictionCol="scale")
    prepared = score.transform(scored.select("expected", "hours", (~F.col("is_open")).cast("double").alias("closed")))
    return PipelineModel(stages=[closure_scores(rows.where(~F.col("is_open"))), score, survival.fit(materialize(prepared))])


def median_hours(scale: Column, spread: float, age: Column) -> Column:
    """Hours by which half of the encounters that were open at ``age`` have closed, under a Weibull law.

    ``scale`` is the law's scale in hours and ``spread`` the inverse of its shape.  The law is worked out in
    logarithms, as an old encounter's cumulative hazard can exceed any double.
    """
    half = F.lit(math.log(math.log(2.0)))
    hazard = (F.log(F.greatest(age, F.lit(1e-9))) - F.log(scale)) / F.lit(spread)
    both = F.greatest(hazard, half) + F.log1p(F.exp(-F.abs(hazard - half)))
    return F.greatest(F.exp(F.log(scale) + F.lit(spread) * both), age)


def closure_delay_model(inputs: ReportInputs, as_of: dt.date | None = None) -> DataFrame:
    """Predicted hours to close for the open strict-cohort encounters.

    ``typical_closure_hours`` is the median for such encounters, ``predicted_closure_hours`` the median
    for those that have been open as long as this one, and so never below its ``open_hours`` at ``as_of``.
    Both are NULL when fewer than two encounters have closed at different times, as there is nothing to learn from.
    """
    data = materialize(closure_examples(inputs, as_of))
    open_rows = data.where("is_open").withColumn("open_hours", F.coalesce("open_hours", F.lit(0.0)))
    keys = ["encounter_id", "visit_provider_id", "encounter_type_code", "department_id", "ambient_flag", "open_hours"]
    closed = data.where(~F.col("is_open"))
    halves = closed.groupBy(validation_part(parts=2)).agg(F.countDistinct("open_hours").alias("n")).where("n > 1").count()
    if halves < 2:
        unknown = F.lit(None).cast("double")
        return open_rows.select(*keys, unknown.alias("typical_closure_hours"), unknown.alias("predicted_closure_hours"))
    model = fit_closure_model(data)
    spread = model.stages[-1].scale
    return model.transform(open_rows).select(
        *keys,
        median_hours(F.col("scale"), spread, F.lit(0.0)).alias("typical_closure_hours"),
        median_hours(F.col("scale"), spread, F.col("open_hours")).alias("predicted_closure_hours"),
    )


def weekly_specialty_share(inputs: ReportInputs) -> DataFrame:
    """Cohort encounters and ambient share per (specialty, week)."""
    df = enrich.with_department(inputs.flagged_cohort(columns=("department_id",)), inputs.t.departments, columns=("specialty",))
    return df.groupBy("specialty", X.week_start("contact_date").alias("week_start")).agg(
        F.count(F.lit(1)).alias("total_encounters"),
        F.sum("ambient_flag").cast("bigint").alias("ambient_encounters"),
    ).withColumn("ambient_pct", X.pct("ambient_encounters", "total_encounters"))


def linear_trend_forecast(weekly: DataFrame, key: str, horizon_weeks: int = 13) -> DataFrame:
    """Per ``key``, ``ambient_pct`` against week number fitted by least squares and extended.

    Weeks are weighted by ``total_encounters``.  The fit needs only five sums
    per key, so it is one aggregation with partial aggregation before the
    shuffle.  One row per key and week in the ``horizon_weeks`` after the last
    week of any key, so all forecasts cover the same weeks; they are kept within 0-100.
    """
    epoch = F.lit(WEEK_EPOCH).cast("date")
    x = F.datediff("week_start", epoch) / F.lit(7.0)
    w = F.col("total_encounters").cast("double")
    y = F.col("ambient_pct").cast("double")
    fit = weekly.select(key, "week_start", x.alias("x"), w.alias("w"), y.alias("y")).groupBy(key).agg(
        F.sum("w").alias("sw"),
        F.sum(F.col("w") * F.col("x")).alias("swx"),
        F.sum(F.col("w") * F.col("y")).alias("swy"),
        F.sum(F.col("w") * F.col("x") * F.col("x")).alias("swxx"),
        F.sum(F.col("w") * F.col("x") * F.col("y")).alias("swxy"),
        F.count(F.lit(1)).alias("history_weeks"),
    )
    last_week = weekly.select(F.max("week_start")).scalar()
    denom = F.col("sw") * F.col("swxx") - F.col("swx") * F.col("swx")
    slope = F.when(denom > 0, (F.col("sw") * F.col("swxy") - F.col("swx") * F.col("swy")) / denom).otherwise(F.lit(0.0))
    fit = fit.withColumn("slope", slope).withColumn(
        "intercept", (F.col("swy") - F.col("slope") * F.col("swx")) / F.col("sw")
    )
    ahead = fit.select(
        key, "slope", "intercept", "history_weeks",
        F.explode(F.sequence(F.lit(1), F.lit(horizon_weeks))).alias("weeks_ahead"),
    ).withColumn("week_start", F.date_add(last_week, F.col("weeks_ahead") * 7))
    value = F.col("intercept") + F.col("slope") * F.datediff("week_start", epoch) / F.lit(7.0)
    return ahead.select(
        key,
        "week_start",
        "weeks_ahead",
        F.least(F.greatest(value, F.lit(0.0)), F.lit(100.0)).alias("forecast_ambient_pct"),
        F.col("slope").alias("trend_pct_per_week"),
        "history_weeks",
    )


def ambient_adoption_forecast(inputs: ReportInputs, horizon_weeks: int = 13) -> DataFrame:
    """Weekly ambient share per specialty for the quarter (13 weeks) after the history."""
    return linear_trend_forecast(weekly_specialty_share(inputs), "specialty", horizon_weeks)


def adoption_curves(inputs: ReportInputs, weeks: int = 12) -> DataFrame:
    """Per provider with an ambient encounter: encounters in each of the first ``weeks`` weeks after first use.

    ``seen`` and ``ambient`` are arrays with one count a week; a week without encounters has 0 in both.
    """
    days = provider_days(inputs)
    rel = days.join(first_ambient_dates(days), "provider_id", "inner").withColumn(
        "week", F.floor(F.datediff("contact_date", "first_ambient_date") / F.lit(7)).cast("int")
    ).where((F.col("week") >= 0) & (F.col("week") < weeks))

    def by_week(count: str):
        return F.array(*(F.sum(F.when(F.col("week") == w, F.col(count)).otherwise(0)).cast("double") for w in range(weeks)))

    return rel.groupBy("provider_id").agg(by_week("n").alias("seen"), by_week("a").alias("ambient"))


def log_likelihoods(seen: np.ndarray, ambient: np.ndarray, weights: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """Log likelihood of each provider's counts (rows) with each pattern (columns), up to a term alike for all patterns."""
    return ambient @ np.log(shares).T + (seen - ambient) @ np.log1p(-shares).T + np.log(weights)


def fit_adoption_patterns(curves: DataFrame, k: int = 4, rounds: int = 50, tolerance: float = 1e-3):
    """``(weights, shares)`` of ``k`` adoption patterns: how common each is and its ambient share by week.

    A mixture of binomial counts, fitted by expectation and maximisation.  Only observed encounters count, so
    a provider who started lately has a say in the first weeks alone.  A round adds up each partition's
    counts by pattern, and only these ``k`` rows a partition are shuffled.  It starts from patterns that keep
    one share each, spread over the providers' own shares, so the same curves always give the same patterns.
    """
    weeks = len(curves.first()["seen"])
    share = F.aggregate("ambient", F.lit(0.0), lambda a, b: a + b) / F.aggregate("seen", F.lit(0.0), lambda a, b: a + b)
    levels = curves.select(F.percentile(share, F.array(*(F.lit((i + 0.5) / k) for i in range(k))))).first()[0]
    levels = np.clip(np.array(levels) + np.arange(k) * 1e-3, 0.01, 0.99)  # equal levels would never part
    weights, shares = np.full(k, 1.0 / k), np.repeat(levels[:, None], weeks, axis=1)

    for _ in range(rounds):

        def expected_counts(batches, weights=weights, shares=shares):
            for batch in batches:
                if batch.empty:
                    continue
                seen, ambient = np.stack(batch["seen"]), np.stack(batch["ambient"])
                fit = log_likelihoods(seen, ambient, weights, shares)
                belongs = np.exp(fit - np.logaddexp.reduce(fit, axis=1, keepdims=True))
                sums = np.hstack([belongs.sum(axis=0)[:, None], belongs.T @ seen, belongs.T @ ambient])
                yield pd.DataFrame({"pattern": range(k), **{f"s{i}": sums[:, i] for i in range(sums.shape[1])}})

        names = [f"s{i}" for i in range(1 + 2 * weeks)]
        parts = curves.select("seen", "ambient").mapInPandas(expected_counts, ", ".join(["pattern int", *(f"{n} double" for n in names)]))
        sums = np.array([row[1:] for row in parts.groupBy("pattern").agg(*(F.sum(n) for n in names)).orderBy("pattern").collect()])
        members, seen, ambient = sums[:, 0], sums[:, 1 : 1 + weeks], sums[:, 1 + weeks :]
        # one encounter at the pattern's overall share is added to each week, which also fills weeks without any
        overall = (ambient.sum(axis=1) + 0.5) / (seen.sum(axis=1) + 1.0)
        fitted = np.clip((ambient + overall[:, None]) / (seen + 1.0), 1e-6, 1 - 1e-6)
        moved = np.abs(fitted - shares).max()
        weights, shares = (members + 1.0) / (members.sum() + k), fitted
        if moved < tolerance:
            break
    order = np.argsort(shares.mean(axis=1), kind="stable")
    return weights[order], shares[order]


def provider_adoption_clusters(inputs: ReportInputs, weeks: int = 12, k: int = 4) -> DataFrame:
    """Providers grouped by how their ambient share develops over the first ``weeks`` weeks after first use.

    ``cluster`` is the likeliest of ``k`` patterns, 0 the one with the lowest mean share, and ``certainty`` its
    probability.  ``pattern_pct`` is that pattern's share by week.  No rows when nobody uses the tool.
    """
    curves = materialize(adoption_curves(inputs, weeks))
    schema = (
        "provider_id string, cluster int, certainty double, weeks_observed int, ambient_pct double, pattern_pct array<double>"
    )
    if curves.isEmpty():
        return inputs.spark.createDataFrame([], schema)
    weights, shares = fit_adoption_patterns(curves, k)

    def assign(batches):
        for batch in batches:
            if batch.empty:
                continue
            seen, ambient = np.stack(batch["seen"]), np.stack(batch["ambient"])
            fit = log_likelihoods(seen, ambient, weights, shares)
            best = fit.argmax(axis=1)
            yield pd.DataFrame({
                "provider_id": batch["provider_id"],
                "cluster": best,
                "certainty": np.exp(fit.max(axis=1) - np.logaddexp.reduce(fit, axis=1)).round(6),
                "weeks_observed": (seen > 0).sum(axis=1),
                "ambient_pct": 100.0 * ambient.sum(axis=1) / seen.sum(axis=1),
                "pattern_pct": list((100.0 * shares[best]).round(6)),
            })

    return curves.mapInPandas(assign, schema)


def stratified_chart_review_sample(inputs: ReportInputs, per_stratum: int = 10, seed: int = 42) -> DataFrame:
    """Up to ``per_stratum`` cohort encounters per (specialty, ambient flag), the same on every run.

    Encounters are ranked within a stratum by a seeded hash of their id.  The
    optimizer applies the rank limit inside each partition before the shuffle,
    so a stratum holding most encounters moves only a few rows per partition.
    """
    df = enrich.with_department(inputs.flagged_cohort(columns=("department_id",)), inputs.t.departments, columns=("specialty",))
    key = F.xxhash64(F.col("encounter_id"), F.lit(seed))
    w = Window.partitionBy("specialty", "ambient_flag").orderBy(key, F.col("encounter_id"))
    ranked = df.select(
        "specialty", "ambient_flag", "encounter_id", F.col("contact_date").alias("encounter_date"),
        F.col("visit_provider_id").alias("provider_id"), F.row_number().over(w).alias("sample_rank"),
    )
    return ranked.where(F.col("sample_rank") <= per_stratum)


denial_risk_model_job = as_job(denial_risk_model)
closure_delay_model_job = as_job(closure_delay_model)
ambient_adoption_forecast_job = as_job(ambient_adoption_forecast)
provider_adoption_clusters_job = as_job(provider_adoption_clusters)
stratified_chart_review_sample_job = as_job(stratified_chart_review_sample)
