"""Gender from first names, learnt from the names the service answered.

Features come from the name text only: its last one, two and three letters and its letter
bigrams and trigrams (with start and end marks), hashed into a sparse count vector. A
multinomial naive Bayes model is trained with Spark ML on a random split; the held-out accuracy
is reported with the fitted pipeline.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def name_features(name: Column) -> Column:
    """Array of text features of a name: suffixes and character n-grams."""
    s = F.concat(F.lit("^"), F.lower(name), F.lit("$"))
    grams = [F.transform(F.sequence(F.lit(1), F.greatest(F.length(s) - n + 1, F.lit(1))),
                         lambda i, n=n: F.concat(F.lit(f"g{n}:"), F.substring(s, i, n))) for n in (2, 3)]
    low = F.lower(name)
    suffixes = F.array(*[F.concat(F.lit(f"s{n}:"), F.substring(low, -n, n)) for n in (1, 2, 3)])
    return F.concat(suffixes, *grams)


def train(labelled: DataFrame, model_path: str, seed: int = 42, train_share: float = 0.8
          ) -> tuple[PipelineModel, float, DataFrame]:
    """Fit on ``train_share`` of ``labelled`` (``name, gender``), store the model at ``model_path``
    and return the stored model, its held-out accuracy and the held-out rows.

    Scoring uses the stored copy: it carries no training summary, which would tie the model to the
    session that fitted it.
    """
    data = labelled.select("name", "gender", name_features(F.col("name")).alias("features_raw"))
    train_df, test_df = data.randomSplit([train_share, 1.0 - train_share], seed=seed)
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="gender", outputCol="label", stringOrderType="alphabetAsc"),
        HashingTF(inputCol="features_raw", outputCol="features", numFeatures=1 << 16),
        NaiveBayes(smoothing=1.0, modelType="multinomial"),
    ])
    pipeline.fit(train_df).write().overwrite().save(model_path)
    model = PipelineModel.load(model_path)
    scored = model.transform(test_df)
    acc = scored.select(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    return model, float(acc or 0.0), test_df


def predict(model: PipelineModel, names: DataFrame, name_col: str = "first_name") -> DataFrame:
    """``name_col, gender, probability`` with the probability of the predicted gender (>= 0.5)."""
    labels = model.stages[0].labels
    feats = names.select(name_col, name_features(F.col(name_col)).alias("features_raw"), F.lit("female").alias("gender"))
    scored = model.stages[2].transform(model.stages[1].transform(feats))
    probs = vector_to_array("probability")
    gender = F.element_at(F.array(*[F.lit(x) for x in labels]), F.col("prediction").cast("int") + 1)
    return scored.select(name_col, gender.alias("gender"), F.array_max(probs).alias("probability"))
