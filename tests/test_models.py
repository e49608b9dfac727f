"""Model and sampling jobs: held-out accuracy, planted signals, exact trend extension, brute-force samples."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from ambientlens.config import ReportConfig
from ambientlens.operators import enrich
from ambientlens.plans import adoption, models
from ambientlens.plans.inputs import ReportInputs
from ambientlens.plans.reference_sql import reference_sql
from ambientlens.sources.tables import Tables
from builders import d, ts, write_tables
from conftest import sf_dir
from oracle import duckdb_rows

CFG = ReportConfig(start_date=dt.date(2024, 1, 1), end_date=dt.date(2024, 12, 31))


def auc(df) -> float:
    return BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(df)


def planted_tables(spark, folder: str) -> str:
    """Made-up encounters whose denials follow the CPT code and whose closure time follows the type."""
    rng = random.Random(5)
    hours_by_type = {3: 48, 76: 10, 101: 2}
    encounters, accounts, invoices, denials = [], [], [], []
    for i in range(1, 801):
        etype = (3, 76, 101)[i % 3]
        code = "99215" if i % 2 else "99213"
        checkin = dt.datetime(2024, 1, 1, 8) + dt.timedelta(days=i % 300)
        is_open = i % 11 == 0
        close = None if is_open else checkin + dt.timedelta(hours=hours_by_type[etype])
        encounters.append(dict(
            encounter_id=i, contact_date=checkin.date(), encounter_type_code=etype, appt_status_code=2,
            visit_type_id="V1", visit_provider_id=f"{1000000 + i % 7}", department_id=10 + i % 3,
            checkin_time=checkin, close_time=close, effective_time=checkin, los_cpt_code=code,
            calculated_levels=[3], extract_time=ts("2025-01-01 00:00:00"),
        ))
        accounts.append(dict(account_id=i, primary_encounter_id=i, account_class="PB", created_date=d("2024-01-01")))
        invoices.append(dict(invoice_id=i, account_id=i, invoice_number=f"INV{i}", invoice_date=d("2024-02-01")))
        denied = rng.random() < (0.9 if code == "99215" else 0.1)
        if denied:
            denials.append(dict(denial_id=i, invoice_id=i, initial_denial_yn="Y", denial_code="CO",
                                denial_date=d("2024-02-10")))
    departments = [dict(department_id=10 + k, department_name=f"D{k}", specialty=f"S{k}", pos_id=None) for k in range(3)]
    rows = dict(encounters=encounters, accounts=accounts, invoices=invoices, denials=denials, departments=departments)
    return write_tables(spark, folder, rows)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    folder = planted_tables(spark, str(tmp_path_factory.mktemp("planted")))
    return ReportInputs(Tables(spark, folder), CFG)


@pytest.mark.parametrize("location", ["sf0.01", "odd"])
def test_denial_scores_every_held_out_encounter_once(spark, location):
    folder = sf_dir(location)
    scored = models.denial_risk_model_job(spark, folder)
    assert scored.columns == ["encounter_id", "label", "score"]
    rows = scored.collect()
    _, cohort = duckdb_rows(folder, reference_sql("encounter_cohort"))
    _, flags = duckdb_rows(folder, reference_sql("initial_denials"))
    in_cohort = {r[0] for r in cohort}
    expected = {r[0]: r[1] for r in flags if r[0] in in_cohort and r[0] % 5 == 0}
    assert len(rows) == len(expected)
    assert {r["encounter_id"]: r["label"] for r in rows} == expected
    assert all(0.0 <= r["score"] <= 1.0 for r in rows)
    assert auc(scored) >= 0.5


def test_denial_model_finds_a_planted_signal(planted):
    scored = models.denial_risk_model(planted)
    assert scored.count() == 160
    assert auc(scored) > 0.8


def test_denial_model_without_signal_scores_the_base_rate(planted):
    # the same encounters with labels shuffled against the features
    data = models.denial_examples(planted)
    shuffled = data.withColumn("label", (F.xxhash64("encounter_id", F.lit(3)) % 5 == 0).cast("int"))
    model = models.fit_denial_model(shuffled.where(F.col("encounter_id") % 5 != 0))
    assert model.stages[-1].coefficients.numNonzeros() == 0


def test_a_weak_signal_gives_a_model_at_either_table_size(planted):
    # made-up labels that are more frequent for one type of encounter
    data = models.denial_examples(planted).where("encounter_id % 5 != 0")
    for copies in (1, 4):
        more = data.withColumn("copy", F.explode(F.array(*map(F.lit, range(copies))))).withColumn("encounter_id", F.col("encounter_id") + 100_000 * F.col("copy"))
        draw = F.pmod(F.xxhash64("encounter_id", F.lit(5)), F.lit(100))
        weak = more.withColumn("label", (draw < F.when(F.col("encounter_type") == "3", 45).otherwise(15)).cast("int"))
        assert models.fit_denial_model(weak).stages[-1].coefficients.numNonzeros() > 0


MEAN_HOURS = {3: 120.0, 76: 40.0, 101: 12.0}


@pytest.fixture(scope="module")
def delayed(spark, tmp_path_factory):
    """Made-up encounters closed after random hours by type; those not closed by the last day are still open."""
    rng = random.Random(8)
    as_of = dt.datetime(2024, 12, 31)
    encounters = []
    for i in range(1, 3001):
        etype = (3, 76, 101)[i % 3]
        checkin = as_of - dt.timedelta(hours=rng.uniform(1, 400))
        close = checkin + dt.timedelta(hours=rng.expovariate(1 / MEAN_HOURS[etype]))
        encounters.append(dict(
            encounter_id=i, contact_date=checkin.date(), encounter_type_code=etype, appt_status_code=2,
            visit_provider_id=f"{1000000 + i % 7}", department_id=10 + i % 4, checkin_time=checkin,
            close_time=close if close < as_of else None, effective_time=checkin, extract_time=as_of,
        ))
    folder = write_tables(spark, str(tmp_path_factory.mktemp("delayed")), dict(encounters=encounters))
    return ReportInputs(Tables(spark, folder), CFG)


def test_closure_model_learns_delays_from_closed_and_open_encounters(delayed):
    out = models.closure_delay_model(delayed).collect()
    assert len(out) > 200
    for code, mean in MEAN_HOURS.items():
        rows = [r for r in out if r["encounter_type_code"] == code]
        median = mean * math.log(2)
        typical = sum(r["typical_closure_hours"] for r in rows) / len(rows)
        assert typical == pytest.approx(median, rel=0.25)
        # with such delays, the time still to go does not depend on the time passed
        to_go = sum(r["predicted_closure_hours"] - r["open_hours"] for r in rows) / len(rows)
        assert to_go == pytest.approx(median, rel=0.35)


def test_closure_model_beats_the_median_on_encounters_it_has_not_seen(delayed):
    data = models.closure_examples(delayed)
    unseen = F.col("encounter_id") % 4 == 0
    model = models.fit_closure_model(data.where(~unseen))
    rows = model.transform(data.where(unseen & ~F.col("is_open")))
    typical = models.median_hours(F.col("scale"), model.stages[-1].scale, F.lit(0.0))
    baseline = data.where(~unseen & ~F.col("is_open")).agg(F.median("open_hours")).first()[0]
    errors = rows.agg(F.avg(F.abs(typical - F.col("open_hours"))), F.avg(F.abs(F.lit(baseline) - F.col("open_hours")))).first()
    assert errors[0] < 0.95 * errors[1]


def test_closure_model_without_closed_encounters_predicts_nothing(delayed):
    never = delayed.t.encounters.withColumn("close_time", F.lit(None).cast("timestamp_ntz"))
    out = models.closure_delay_model(ReportInputs(delayed.t.with_table("encounters", never), CFG))
    assert out.count() == out.where("predicted_closure_hours IS NULL").count() == 3000


@pytest.mark.parametrize("location", ["sf0.01", "odd"])
def test_closure_predictions_cover_open_encounters(spark, location):
    folder = sf_dir(location)
    out = models.closure_delay_model_job(spark, folder)
    inputs = ReportInputs.load(spark, folder)
    open_ids = inputs.cohort(strict=True, columns=("close_time",)).where("close_time IS NULL").select("encounter_id")
    got = [r["encounter_id"] for r in out.select("encounter_id").collect()]
    assert len(got) == len(set(got))
    assert set(got) == {r[0] for r in open_ids.collect()}
    assert out.where("predicted_closure_hours IS NULL OR predicted_closure_hours < open_hours").count() == 0
    assert out.where("typical_closure_hours IS NULL OR typical_closure_hours <= 0").count() == 0


def test_trend_forecast_extends_a_line_exactly(spark):
    weeks = [dt.date(2024, 1, 1) + dt.timedelta(weeks=i) for i in range(10)]
    rows = [("A", w, 50, 10.0 + 2.0 * i) for i, w in enumerate(weeks)]
    rows += [("B", w, 20, 20.0 - 5.0 * i) for i, w in enumerate(weeks[:4])]
    weekly = spark.createDataFrame(rows, "specialty string, week_start date, total_encounters long, ambient_pct double")
    out = {(r["specialty"], r["weeks_ahead"]): r for r in models.linear_trend_forecast(weekly, "specialty", 13).collect()}
    assert len(out) == 26
    a1 = out[("A", 1)]
    assert a1["week_start"] == dt.date(2024, 3, 11)
    assert a1["forecast_ambient_pct"] == pytest.approx(30.0)
    assert a1["trend_pct_per_week"] == pytest.approx(2.0)
    assert out[("A", 13)]["forecast_ambient_pct"] == pytest.approx(54.0)
    assert out[("B", 1)]["week_start"] == dt.date(2024, 3, 11)
    assert out[("B", 1)]["forecast_ambient_pct"] == 0.0
    assert out[("B", 1)]["history_weeks"] == 4


def test_forecast_covers_every_specialty_for_a_quarter(spark):
    folder = sf_dir("sf0.01")
    out = models.ambient_adoption_forecast_job(spark, folder)
    weekly = models.weekly_specialty_share(ReportInputs.load(spark, folder))
    counts = {r["specialty"]: r["n"] for r in out.groupBy("specialty").agg(F.count("*").alias("n")).collect()}
    assert set(counts) == {r["specialty"] for r in weekly.select("specialty").distinct().collect()}
    assert set(counts.values()) == {13}
    assert out.select("week_start").distinct().count() == 13
    assert out.where("forecast_ambient_pct < 0 OR forecast_ambient_pct > 100").count() == 0


@pytest.mark.parametrize("location", ["sf0.01", "odd"])
def test_adoption_clusters_cover_providers_and_repeat(spark, location):
    folder = sf_dir(location)
    first = sorted(tuple(r) for r in models.provider_adoption_clusters_job(spark, folder).collect())
    again = sorted(tuple(r) for r in models.provider_adoption_clusters_job(spark, folder).collect())
    assert first == again
    users = adoption.provider_first_ambient_use_job(spark, folder).select("provider_id").collect()
    assert [r[0] for r in first] == sorted(r[0] for r in users)
    assert {r[1] for r in first} <= set(range(4))


def made_up_curves(spark, providers: int, seed: int):
    """Made-up providers of two patterns: steady use at 70 %, and use that falls from 90 % to 10 %."""
    rng = random.Random(seed)
    patterns = [[0.7] * 12, [0.9, 0.8, 0.6, 0.4, 0.2] + [0.1] * 7]
    rows = []
    for i in range(providers):
        weeks = 12 if i % 4 else 5  # every fourth one started lately
        seen = [float(rng.randint(4, 12)) if w < weeks and rng.random() < 0.8 else 0.0 for w in range(12)]
        seen[0] = 5.0
        ambient = [float(sum(rng.random() < p for _ in range(int(n)))) for n, p in zip(seen, patterns[i % 2])]
        rows.append((str(i), seen, ambient))
    return spark.createDataFrame(rows, "provider_id string, seen array<double>, ambient array<double>")


def test_adoption_patterns_are_found_despite_missing_weeks(spark):
    weights, shares = models.fit_adoption_patterns(made_up_curves(spark, 300, 1), k=2)
    assert weights == pytest.approx([0.5, 0.5], abs=0.05)
    assert shares[0] == pytest.approx([0.9, 0.8, 0.6, 0.4, 0.2] + [0.1] * 7, abs=0.08)
    assert shares[1] == pytest.approx([0.7] * 12, abs=0.08)
    # providers it has not seen fit the patterns better than one common curve
    unseen = made_up_curves(spark, 100, 2).toPandas()
    seen, ambient = np.stack(unseen["seen"]), np.stack(unseen["ambient"])
    common = (ambient.sum(axis=0) / seen.sum(axis=0))[None, :]
    fit = np.logaddexp.reduce(models.log_likelihoods(seen, ambient, weights, shares), axis=1).sum()
    assert fit > models.log_likelihoods(seen, ambient, np.ones(1), common).sum() + 100


def test_adoption_clusters_are_empty_without_ambient_use(delayed):
    assert models.provider_adoption_clusters(delayed).collect() == []


@pytest.mark.parametrize("location", ["sf0.01", "odd"])
def test_chart_review_sample_matches_brute_force(spark, location):
    folder = sf_dir(location)
    inputs = ReportInputs.load(spark, folder)
    got = models.stratified_chart_review_sample(inputs, per_stratum=7, seed=42)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    cohort = enrich.with_department(inputs.flagged_cohort(columns=("department_id",)), inputs.t.departments, columns=("specialty",))
    everyone = cohort.select(
        "specialty", "ambient_flag", "encounter_id", F.xxhash64("encounter_id", F.lit(42)).alias("h")
    ).toPandas()
    everyone = everyone.sort_values(["h", "encounter_id"])
    everyone["rank"] = everyone.groupby(["specialty", "ambient_flag"], dropna=False).cumcount() + 1
    expected = everyone[everyone["rank"] <= 7]
    want = sorted(zip(expected.specialty.fillna("~"), expected.ambient_flag, expected.encounter_id, expected["rank"]))
    have = sorted((r["specialty"] or "~", r["ambient_flag"], r["encounter_id"], r["sample_rank"]) for r in got.collect())
    assert have == want
    again = sorted((tuple(r) for r in models.stratified_chart_review_sample(inputs, per_stratum=7, seed=42).collect()), key=repr)
    assert again == sorted((tuple(r) for r in got.collect()), key=repr)
