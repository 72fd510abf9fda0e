"""The logistic regression pipeline shared by all scoring models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, SQLTransformer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, explode, lit

from growthlens.runtime import cached

# Every executor holds a name and a coefficient per category. Exceeding this limit raises; categories are never merged.
MAX_CATEGORIES = 1_000_000

# Ridge penalty strength, as an approximate number of pseudo-observations. Its effect shrinks as the training set grows.
SHRINKAGE_EXAMPLES = 25


def fit_category_encoder(
    examples: DataFrame, columns: Sequence[str], output_col: str = "categories"
) -> PipelineModel:
    """Fit a stage that one-hot encodes the string `columns` of `examples` into the vector `output_col`.

    Nulls and unseen values are encoded as all zeros.
    """
    tags_sql = ", ".join(f"concat('{name}=', `{name}`)" for name in columns)
    tagger = SQLTransformer(
        statement=f"SELECT *, array_compact(array({tags_sql})) AS {output_col}_tags FROM __THIS__"
    )
    distinct_tags = (
        tagger.transform(examples)
        .select(explode(f"{output_col}_tags"))
        .distinct()
        .take(MAX_CATEGORIES + 1)
    )
    if len(distinct_tags) > MAX_CATEGORIES:
        raise ValueError(
            f"{', '.join(columns)} have more than {MAX_CATEGORIES} values."
        )
    vocabulary = sorted(row[0] for row in distinct_tags) or ["none"]
    return PipelineModel(
        [
            tagger,
            CountVectorizerModel.from_vocabulary(
                vocabulary, f"{output_col}_tags", output_col
            ),
        ]
    )


def fit_classifier(
    examples: DataFrame,
    label_col: str,
    *,
    numeric: Sequence[str],
    vectors: Sequence[str],
    encoders: Sequence[Transformer],
    weight: Column | float = 1.0,
) -> PipelineModel:
    """Fit a logistic regression on the boolean `label_col`, for use by `with_score`.

    The features are the non-null `numeric` columns and the `vectors` produced by `encoders`. `weight`
    is each row's sample weight. The cost of a solver iteration scales with the non-zero feature values.
    """
    stages = [
        *encoders,
        VectorAssembler(inputCols=[*numeric, *vectors], outputCol="features"),
    ]
    encoded = (
        PipelineModel(stages)
        .transform(examples)
        .select(
            "features",
            col(label_col).cast("double").alias("label"),
            lit(weight).alias("weight"),
        )
    )
    with cached(encoded.union(_prior_examples(encoded))) as training:
        # An example contributes at most 1/4 as much Fisher information per coefficient as a unit of penalty.
        penalty = SHRINKAGE_EXAMPLES / 4 / training.agg(F.sum("weight")).first()[0]
        estimator = LogisticRegression(
            weightCol="weight", regParam=penalty, standardization=False, tol=1e-5
        )
        model = estimator.fit(training)
    # Drop the training summary: it references the SparkSession, which is not serialisable after using an Observation.
    model._java_obj.setSummary(examples.sparkSession._jvm.scala.Option.empty())
    return PipelineModel([*stages, model])


def with_score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add `score`, the positive-class probability predicted by a `model` from `fit_classifier`."""
    return model.transform(df).withColumn(
        "score", vector_to_array(col("probability"))[1]
    )


def _prior_examples(encoded: DataFrame) -> DataFrame:
    """Return one all-zero example per class, to keep the fit finite when the data is empty or has only one class."""
    n_features = encoded.schema["features"].metadata["ml_attr"]["num_attrs"]
    zero_vector = array_to_vector(array_repeat(lit(0.0), n_features))
    return encoded.sparkSession.range(0, 2, 1, 1).select(
        zero_vector, col("id").cast("double"), lit(1.0)
    )


def save_and_reload(model: PipelineModel, output_dir: str) -> PipelineModel:
    """Save `model` to `<output_dir>/model` and reload it, so that scoring uses exactly the persisted model."""
    model.save(f"{output_dir}/model")
    return PipelineModel.load(f"{output_dir}/model")
