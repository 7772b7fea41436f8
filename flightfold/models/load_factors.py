"""Estimate passenger counts for upcoming slots, a field that neither feed populates."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from flightfold import defaults
from flightfold.functions.sql import literal, aliased_columns
from flightfold.models.training import (
    FeatureSpec,
    ModelEvaluation,
    clamp,
    fit_regression,
    register_model,
    save_model,
)
from flightfold.storage.scratch import save_to_scratch
from flightfold.storage.warehouse import Warehouse, trial_warehouse

LOAD_MODEL = "load_factor"

LOAD_FEATURES = FeatureSpec(
    codes={
        "operator": "coalesce(operator_name, operator_code)",
        "airport": "airport",
        "far_end": "last_next_iata",
        "service": "service_type",
        "weekday": "weekday(slot_date)",
        "hour": "left(slot_time, 2)",
    },
    numbers={},
)


def predict_load_factors(model: PipelineModel, slots_df: DataFrame) -> DataFrame:
    """Add ``predicted_load``, clamped to [0, 1], and ``expected_pax`` to slot rows."""
    prediction_columns = aliased_columns(
        predicted_load=clamp("prediction", 0, 1), expected_pax="seats * predicted_load"
    )
    return model.transform(slots_df).select(*slots_df.columns, *prediction_columns)


def train_load_factors(warehouse: Warehouse, score_from: date) -> DataFrame:
    """Train on slots before ``score_from``, save the model and score the remaining slots."""
    slots_df = (
        warehouse.read("slot_rows")
        .filter("seats > 0")
        .selectExpr("*", "IF(loadfactor BETWEEN 0 AND 1, loadfactor, NULL) AS label")
    )
    train_df = slots_df.filter(
        f"slot_date < {literal(score_from)} AND label IS NOT NULL"
    )
    model = fit_regression(train_df, LOAD_FEATURES, typical=0.75, spread=0.1)
    [(mean_load,)] = train_df.selectExpr("avg(label)").collect()
    upcoming_df = predict_load_factors(
        model, slots_df.filter(f"slot_date >= {literal(score_from)}")
    )
    predictions = save_to_scratch(
        upcoming_df.select(
            "slot_id", "seats", "predicted_load", "expected_pax", "label"
        ),
        held_out_rows="count(label)",
        score="avg(abs(label - predicted_load))",
        baseline=f"avg(abs(label - {literal(mean_load)}))",
    )
    evaluation = ModelEvaluation("mean absolute error", **predictions.totals)
    register_model(
        warehouse, LOAD_MODEL, save_model(warehouse, LOAD_MODEL, model), evaluation
    )
    return predictions.rows.drop("label")


def load_factor_model(
    spark: SparkSession, location: str, score_from: date = defaults.LOAD_SCORING_FROM
) -> DataFrame:
    """Predict the load factor and passenger count for each upcoming slot row that has seats."""
    return train_load_factors(trial_warehouse(spark, location), score_from)
