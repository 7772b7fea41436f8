"""Train, evaluate and persist the linear models used for predictions.

Categorical codes are hashed into a fixed number of features, so model and task sizes do not grow
with the number of airlines or airports, and unseen or null codes need no special handling.
"""

import logging
from collections.abc import Mapping
from dataclasses import astuple, dataclass
from uuid import uuid4

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from flightfold.functions.sql import create_local_df, union_all
from flightfold.schemas import columns
from flightfold.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

REPORTS_TABLE = "model_reports"

_REPORT_SCHEMA = columns(
    "model, path, metric, held_out_rows bigint, score double, baseline double"
)
_NUM_HASHED_FEATURES = 1024


@dataclass(frozen=True)
class FeatureSpec:
    """Features as SQL expressions. Categorical ``codes`` may be null; ``numbers`` must not be."""

    codes: Mapping[str, str]
    numbers: Mapping[str, str]

    def encoder(self) -> PipelineModel:
        categorical = {
            f"code_{name}": f"string({expr})" for name, expr in self.codes.items()
        }
        numeric = {
            f"number_{name}": f"double({expr})" for name, expr in self.numbers.items()
        }
        select_list = ", ".join(
            f"{expr} AS {name}" for name, expr in (categorical | numeric).items()
        )
        return PipelineModel(
            [
                SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__"),
                FeatureHasher(
                    inputCols=list(categorical),
                    outputCol="codes",
                    numFeatures=_NUM_HASHED_FEATURES,
                ),
                VectorAssembler(inputCols=["codes", *numeric], outputCol="features"),
            ]
        )


@dataclass(frozen=True)
class ModelEvaluation:
    """A model's score on held-out data, with a naive baseline for comparison."""

    metric: str
    held_out_rows: int
    score: float | None
    baseline: float | None


def clamp(value: str, low: float, high: float) -> str:
    """Return a SQL expression that clamps ``value`` to ``[low, high]``, preserving nulls."""
    return f"IF({value} IS NULL, NULL, least(greatest({value}, {low}D), {high}D))"


def _add_prior_examples(train_df: DataFrame, labels: tuple[float, float]) -> DataFrame:
    """Add two label-only examples so a model can be fitted even without historical data."""
    prior_df = create_local_df(
        train_df.sparkSession, {"label": "double"}, [(label,) for label in labels]
    )
    return union_all([train_df, prior_df])


def fit_regression(
    train_df: DataFrame, features: FeatureSpec, typical: float, spread: float
) -> PipelineModel:
    """Fit a ridge regression on ``label`` using a single-pass solver.

    ``typical`` and ``spread`` give the approximate center and scale of the labels. Regularization
    halves the effect of a category that occurs only three times.
    """
    encoder = features.encoder()
    encoded_df = encoder.transform(
        _add_prior_examples(train_df, (typical - spread, typical + spread))
    )
    reg_param = 3 * spread / encoded_df.count()
    model = LinearRegression(
        solver="normal", regParam=reg_param, standardization=False
    ).fit(encoded_df)
    return PipelineModel([*encoder.stages, model])


def fit_classifier(train_df: DataFrame, features: FeatureSpec) -> PipelineModel:
    """Fit a regularized logistic regression on a binary ``label`` (0 or 1)."""
    encoder = features.encoder()
    encoded_df = encoder.transform(_add_prior_examples(train_df, (0.0, 1.0)))
    estimator = LogisticRegression(
        regParam=10 / encoded_df.count(), standardization=False, maxIter=50, tol=1e-4
    )
    return PipelineModel([*encoder.stages, estimator.fit(encoded_df)])


def save_model(warehouse: Warehouse, name: str, model: PipelineModel) -> str:
    path = f"{warehouse.root}/models/{name}-{uuid4().hex}"
    model.save(path)
    return path


def register_model(
    warehouse: Warehouse, name: str, path: str, evaluation: ModelEvaluation
) -> None:
    """Mark a saved model as current by upserting its path and metrics into ``model_reports``."""
    with warehouse.transaction(name) as tables:
        report_df = create_local_df(
            warehouse.spark, _REPORT_SCHEMA, [(name, path, *astuple(evaluation))]
        )
        tables.upsert(REPORTS_TABLE, report_df, ["model"])
    log.info("%s stored at %s: %s", name, path, evaluation)


def load_model(warehouse: Warehouse, name: str) -> PipelineModel:
    """Load the model most recently registered under ``name``."""
    paths = dict(warehouse.read(REPORTS_TABLE).select("model", "path").collect())
    return PipelineModel.load(paths[name])
