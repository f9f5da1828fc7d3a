"""Regularised linear models over hashed categorical features, trained with MLlib.

Feature hashing needs no vocabulary, so model size is fixed regardless of the number of owners or markets,
and a missing or unseen value contributes nothing to a score.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.functions.sql import Sql
from tallyward.runtime import create_local_df

# Two low-weight examples without features keep the fit well defined when training data is empty or has one class.
_PRIOR_EXAMPLES = [{"target": 0.0, "weight": 0.01}, {"target": 1.0, "weight": 0.01}]
_EXAMPLES_PER_TASK = 50_000


@dataclass(frozen=True)
class LinearModel(ABC):
    """Base class for models that predict ``label`` and write the prediction to the ``output`` column.

    ``categories`` and ``numbers`` list the categorical and numeric features. ``shrinkage`` is the L2 regularisation
    strength; its effect on a category's coefficient decreases as the category gains training examples.
    """

    label: str
    output: str
    categories: Sequence[str]
    numbers: Sequence[str] = ()
    shrinkage: float = 5.0
    hash_buckets: int = 2**16

    def fit(self, cases: DataFrame) -> PipelineModel:
        """Train on the labelled cases. The result can be persisted with ``save`` and restored with ``load``."""
        feature_columns = [*self.categories, *self.numbers]
        labelled_df = cases.filter(f"{self.label} IS NOT NULL").selectExpr(
            *feature_columns, f"{self._target()} AS target", "1D AS weight"
        )
        prior_df = create_local_df(
            cases.sparkSession, _PRIOR_EXAMPLES, "target double, weight double"
        ).coalesce(1)
        training_df = labelled_df.unionByName(prior_df, allowMissingColumns=True)
        num_examples = training_df.count()
        hasher = FeatureHasher(
            numFeatures=self.hash_buckets,
            inputCols=feature_columns,
            categoricalCols=[*self.categories],
            outputCol="features",
        )
        estimator = self._learner(
            labelCol="target",
            weightCol="weight",
            regParam=self.shrinkage / num_examples,
            standardization=False,
            maxIter=50,
            tol=1e-4,
        )
        # Each task returns a model-sized gradient on every iteration, so coalesce to avoid small partitions.
        coalesced_df = training_df.coalesce(num_examples // _EXAMPLES_PER_TASK + 1)
        return PipelineModel([hasher, estimator.fit(hasher.transform(coalesced_df))])

    def score(self, fitted_model: PipelineModel, cases: DataFrame) -> DataFrame:
        """Return ``cases`` with predictions in the ``output`` column, which is never null."""
        return fitted_model.transform(cases).select(
            *cases.columns, self._score().alias(self.output)
        )

    @abstractmethod
    def quality(
        self, scored_df: DataFrame, training_df: DataFrame
    ) -> dict[str, float | None]:
        """Compute evaluation metrics on the labelled rows of ``scored_df``."""

    @abstractmethod
    def _target(self) -> Sql: ...

    @abstractmethod
    def _learner(self, **params: object) -> Estimator: ...

    @abstractmethod
    def _score(self) -> Column: ...


class RiskModel(LinearModel):
    """Logistic regression that predicts the probability of a boolean label being true."""

    def quality(
        self, scored_df: DataFrame, training_df: DataFrame
    ) -> dict[str, float | None]:
        labelled_df = scored_df.selectExpr(
            f"{self._target()} AS label", self.output
        ).filter("label IS NOT NULL")
        summary = labelled_df.selectExpr(
            "double(count(*)) AS labelled_cases",
            "avg(label) AS observed_rate",
            f"avg({self.output}) AS mean_risk",
        ).first()
        has_both_labels = 0 < (summary.observed_rate or 0) < 1
        evaluator = BinaryClassificationEvaluator(rawPredictionCol=self.output)
        return {
            **summary.asDict(),
            "area_under_roc": (
                evaluator.evaluate(labelled_df) if has_both_labels else None
            ),
        }

    def _target(self) -> Sql:
        return f"double({self.label})"

    def _learner(self, **params: object) -> Estimator:
        return LogisticRegression(**params)

    def _score(self) -> Column:
        return vector_to_array(F.col("probability"))[1]


class DurationModel(LinearModel):
    """Ridge regression on log days. Effects are multiplicative, and predictions are typical durations, not means."""

    def quality(
        self, scored_df: DataFrame, training_df: DataFrame
    ) -> dict[str, float | None]:
        median_days = training_df.selectExpr(f"median({self.label})").scalar()
        summary_df = scored_df.agg(
            F.expr(f"double(count({self.label})) AS labelled_cases"),
            F.expr(f"avg(abs({self.output} - {self.label})) AS mean_abs_error"),
            F.avg(F.abs(median_days - F.col(self.label))).alias(
                "mean_abs_error_of_median"
            ),
        )
        return summary_df.first().asDict()

    def _target(self) -> Sql:
        return f"log1p({self.label})"

    def _learner(self, **params: object) -> Estimator:
        return LinearRegression(solver="l-bfgs", **params)

    def _score(self) -> Column:
        return F.expr("greatest(expm1(prediction), 0D)")
