"""Logistic regression on token sets, shared by the failure risk and injection classifiers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from meterlake.learning import convergence
from meterlake.sources.workspace import scratch

# Predicted probabilities are bounded to [MARGIN, 1 - MARGIN].
MARGIN = 1e-12
# Training stops when the gradient or the recent relative improvement falls below this tolerance.
TOLERANCE = 1e-6


@dataclass(frozen=True)
class TokenClassifier:
    """A trained classifier. Feature hashing keeps its size fixed and handles unseen tokens."""

    hashing: HashingTF
    model: LogisticRegressionModel | None
    base_rate: float

    @classmethod
    def fit(
        cls, examples: DataFrame, hash_bits: int, penalty: float
    ) -> TokenClassifier:
        """Train on rows with ``tokens``, a boolean ``label`` and a ``weight``.

        ``penalty`` is the L2 strength, expressed as the precision of a Gaussian prior on each
        coefficient, so its effect decreases as the training set grows. If either class is missing,
        the classifier falls back to the smoothed base rate.
        """
        hashing = HashingTF(
            numFeatures=2**hash_bits,
            binary=True,
            inputCol="tokens",
            outputCol="features",
        )
        train_df = hashing.transform(examples).selectExpr(
            "features", "int(label) AS label", "weight"
        )
        with scratch(examples.sparkSession) as stage:
            train_df = stage(train_df)
            weight_sums = train_df.selectExpr(
                "ifnull(sum(label * weight), 0)", "ifnull(sum(weight), 0)"
            )
            positive_weight, total_weight = weight_sums.first()
            model = None
            if 0 < positive_weight < total_weight:
                model = LogisticRegression(
                    weightCol="weight",
                    regParam=penalty / total_weight,
                    standardization=False,
                    tol=TOLERANCE,
                    maxIter=convergence.GIVE_UP_AFTER,
                ).fit(train_df)
                iterations = model.summary.totalIterations
                convergence.require_convergence("Logistic regression", iterations)
        return cls(hashing, model, (positive_weight + 1) / (total_weight + 2))

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the positive-class probability as ``output_col`` and drop ``tokens``."""
        passthrough_cols = [column for column in df.columns if column != "tokens"]
        if self.model is None:
            return df.select(*passthrough_cols, lit(self.base_rate).alias(output_col))
        probability = MARGIN + vector_to_array("probability")[1] * (1 - 2 * MARGIN)
        predictions = self.model.transform(self.hashing.transform(df))
        return predictions.select(*passthrough_cols, probability.alias(output_col))
