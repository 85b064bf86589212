"""Line sentiment classifier: unicode tokens, hashed TF-IDF, logistic regression.

The model is an MLlib pipeline whose first stage tokenizes text with the
unicode profile (as a SQL statement, so the saved model carries its own
tokenizer), followed by feature hashing, IDF weighting and a logistic
regression. Training and scoring are distributed MLlib jobs; the feature
space is fixed by the hashing width, not by the vocabulary.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordloom.functions.tokenize import NON_WORD, WHITESPACE

NUM_FEATURES = 1 << 18
HOLDOUT_MODULUS = 5

# The unicode profile as Spark SQL (raw literals keep the regex backslashes).
# A null text gives an empty token list, never null: predicates over the
# predictions may be evaluated before a filter on the text.
_TOKENIZE_SQL = (
    "SELECT *, filter(transform(filter(split(coalesce(value, ''), r'{ws}'), p -> p != ''), "
    "p -> trim(regexp_replace(lower(p), r'{nw}', ' '))), w -> w != '') AS tokens "
    "FROM __THIS__"
).format(ws=WHITESPACE, nw=NON_WORD)


def latest_labels(labels: DataFrame) -> DataFrame:
    """One label per line: the latest non-null one, ties to the larger label_id."""
    w = Window.partitionBy("file_id", "line_no").orderBy(
        F.desc("labelled_at"), F.desc("label_id")
    )
    chosen = labels.where(F.col("sentiment").isNotNull()).withColumn("_rn", F.row_number().over(w))
    return chosen.where(F.col("_rn") == 1).select("file_id", "line_no", "sentiment")


def is_held_out(file_id: str = "file_id", line_no: str = "line_no"):
    """Lines kept out of training to measure accuracy."""
    return F.pmod(F.col(file_id) + F.col(line_no), F.lit(HOLDOUT_MODULUS)) == 0


def pipeline(seed: int = 42) -> Pipeline:
    return Pipeline(
        stages=[
            SQLTransformer(statement=_TOKENIZE_SQL),
            HashingTF(inputCol="tokens", outputCol="tf", numFeatures=NUM_FEATURES),
            IDF(inputCol="tf", outputCol="features"),
            LogisticRegression(
                featuresCol="features", labelCol="label", maxIter=20, regParam=0.05,
                elasticNetParam=0.0, standardization=False,
            ),
        ]
    )


def train(lines: DataFrame, labels: DataFrame, seed: int = 42) -> PipelineModel:
    """Fit on labelled current lines that are not held out.

    ``lines`` may be any superset of the labelled lines (only labelled ones
    are used), so callers can pass just the lines that carry a label.
    """
    labelled = lines.join(latest_labels(labels), ["file_id", "line_no"])
    training = labelled.where(~is_held_out()).select(
        "value", F.col("sentiment").cast("double").alias("label")
    )
    return pipeline(seed).fit(training)


def predict(model: PipelineModel, lines: DataFrame) -> DataFrame:
    """``file_id, line_no, p_positive, label`` for every line."""
    scored = model.transform(lines.select("file_id", "line_no", "value"))
    p = vector_to_array("probability")[1]
    return scored.select(
        "file_id",
        "line_no",
        p.alias("p_positive"),
        F.when(p >= 0.5, 1).otherwise(0).cast("int").alias("label"),
    )
