"""Predict arrival delays for departed flights and the probability of a late departure."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from flightfold import defaults
from flightfold.analytics.punctuality import (
    ARRIVAL_DELAY,
    DEPARTURE_DELAY,
    ON_TIME_MINUTES,
)
from flightfold.functions.sql import literal, all_not_null
from flightfold.functions.times import MINUTES_PER_DAY, minutes_between, to_utc_ntz
from flightfold.models.training import (
    FeatureSpec,
    ModelEvaluation,
    clamp,
    fit_classifier,
    fit_regression,
    register_model,
    save_model,
)
from flightfold.plans.voyages import fold_voyages
from flightfold.storage.scratch import materialize, save_to_scratch
from flightfold.storage.warehouse import Warehouse, trial_warehouse

ARRIVAL_MODEL = "arrival_delay"
DEPARTURE_MODEL = "late_departure"

_TIMETABLE_COLUMNS = (
    "voyageid",
    "flight_date",
    "airline_iata",
    "origin_iata",
    "destination_iata",
    "flight_type",
    "std",
    "sta",
)
_TAXI_OUT = minutes_between("coalesce(off_time, atd)", "out_time")
_HAS_TAXI_OUT = f"({_TAXI_OUT} BETWEEN 0 AND 120) IS TRUE"
_HOUR = f"hour({to_utc_ntz('std')})"

ARRIVAL_FEATURES = FeatureSpec(
    codes={
        "operator": "coalesce(trim(left(operating_flightnumber, 3)), airline_iata)",
        "origin": "origin_iata",
        "destination": "destination_iata",
        "has_taxi_out": _HAS_TAXI_OUT,
    },
    numbers={
        "planned_minutes": f"coalesce({clamp(minutes_between('std', 'sta'), 0, 1200)}, 0)",
        "taxi_out": f"IF({_HAS_TAXI_OUT}, {_TAXI_OUT} - 15, 0)",
        "departure_delay": f"coalesce({clamp(DEPARTURE_DELAY, -30, 180)}, 0)",
    },
)

DEPARTURE_FEATURES = FeatureSpec(
    codes={
        "airline": "airline_iata",
        "origin": "origin_iata",
        "service": "flight_type",
        "weekday": "weekday(flight_date)",
        "hour": _HOUR,
    },
    numbers={"hour": f"coalesce({_HOUR} - 12, 0)"},
)


def predict_arrival_delays(model: PipelineModel, states_df: DataFrame) -> DataFrame:
    """Add ``predicted_delay`` in minutes to voyage states that have a departure time."""
    delay_expr = f"{DEPARTURE_DELAY} + prediction AS predicted_delay"
    return model.transform(states_df).selectExpr(*states_df.columns, delay_expr)


def train_arrival_delays(warehouse: Warehouse, score_from: date) -> DataFrame:
    """Train on arrivals before ``score_from``, save the model and score the remaining arrivals.

    The model predicts the minutes gained or lost after departure; the baseline assumes zero. All
    labelled arrivals are used. Some have the wrong date, so whole-day offsets are removed.
    """
    arrivals_df = materialize(
        fold_voyages(warehouse.read("schedule_log"))
        .filter(f"arr_dep = 'A' AND {all_not_null('flight_date', 'std', 'sta', 'atd')}")
        .select(
            *_TIMETABLE_COLUMNS,
            "operating_flightnumber",
            "atd",
            "off_time",
            "out_time",
            "ata",
        )
    )
    delay_change = f"{ARRIVAL_DELAY} - {DEPARTURE_DELAY}"
    half_day = MINUTES_PER_DAY // 2
    train_df = (
        arrivals_df.filter(f"flight_date < {literal(score_from)}")
        .selectExpr(
            "*",
            f"pmod({delay_change} + {half_day}, {MINUTES_PER_DAY}) - {half_day} AS label",
        )
        .filter("label IS NOT NULL")
    )
    model = fit_regression(train_df, ARRIVAL_FEATURES, typical=0.0, spread=10.0)
    predictions = save_to_scratch(
        predict_arrival_delays(
            model, arrivals_df.filter(f"flight_date >= {literal(score_from)}")
        ),
        held_out_rows="count(ata)",
        score=f"approx_percentile(abs({ARRIVAL_DELAY} - predicted_delay), 0.5)",
        baseline=f"approx_percentile(abs({delay_change}), 0.5)",
    )
    evaluation = ModelEvaluation("median absolute error", **predictions.totals)
    register_model(
        warehouse,
        ARRIVAL_MODEL,
        save_model(warehouse, ARRIVAL_MODEL, model),
        evaluation,
    )
    return predictions.rows.select("voyageid", "predicted_delay")


def predict_late_risk(model: PipelineModel, states_df: DataFrame) -> DataFrame:
    """Add ``late_risk``, the probability of departing more than 15 minutes late."""
    late_risk = vector_to_array("probability")[1].alias("late_risk")
    return model.transform(states_df).select(*states_df.columns, late_risk)


def train_late_departures(warehouse: Warehouse, score_from: date) -> DataFrame:
    """Train on departures before ``score_from``, save the model and score the remaining ones.

    The model uses only timetable features, so predictions are available days in advance.
    """
    departures_df = materialize(
        fold_voyages(warehouse.read("schedule_log"))
        .filter(f"arr_dep = 'D' AND {all_not_null('flight_date', 'std')}")
        .selectExpr(
            *_TIMETABLE_COLUMNS,
            f"double({DEPARTURE_DELAY} > {ON_TIME_MINUTES}) AS label",
        )
    )
    train_df = departures_df.filter(
        f"flight_date < {literal(score_from)} AND label IS NOT NULL"
    )
    model_path = save_model(
        warehouse, DEPARTURE_MODEL, fit_classifier(train_df, DEPARTURE_FEATURES)
    )
    # Reload: a newly fitted classifier references its session, which can break task serialization.
    model = PipelineModel.load(model_path)
    predictions = save_to_scratch(
        predict_late_risk(
            model, departures_df.filter(f"flight_date >= {literal(score_from)}")
        ),
        labelled="count(label)",
        has_both="min(label) < max(label)",
    )
    auc = None
    if predictions.totals["has_both"]:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="late_risk")
        auc = evaluator.evaluate(predictions.rows.filter("label IS NOT NULL"))
    evaluation = ModelEvaluation(
        "area under ROC curve", predictions.totals["labelled"], auc, baseline=0.5
    )
    register_model(warehouse, DEPARTURE_MODEL, model_path, evaluation)
    return predictions.rows.select("voyageid", "late_risk")


def arrival_delay_model(
    spark: SparkSession, location: str, score_from: date = defaults.DELAY_SCORING_FROM
) -> DataFrame:
    """Predict the arrival delay of departed flights, which the exported ``eta`` lacks."""
    return train_arrival_delays(trial_warehouse(spark, location), score_from)


def late_departure_model(
    spark: SparkSession, location: str, score_from: date = defaults.DELAY_SCORING_FROM
) -> DataFrame:
    """Predict each departure's probability of being late, using only timetable features."""
    return train_late_departures(trial_warehouse(spark, location), score_from)
