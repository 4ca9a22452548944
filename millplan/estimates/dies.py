"""Predict a material's forming die from its description."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millplan.functions.parsing import parse_width
from millplan.operators.demand import spellings
from millplan.operators.supply import get_forming_dies
from millplan.storage.scratch import materialize

# Feature hashing fixes the number of weights per die, regardless of material count or vocabulary size.
FEATURE_COUNT = 1 << 14
HOLDOUT_MODULUS = 5
# A die forms strips of similar width, so widths are also used as features, binned at these log-scale steps.
WIDTH_STEPS = (0.02, 0.05, 0.12)


def build_material_dataset(components: DataFrame, stock: DataFrame) -> DataFrame:
    """Return each material that has a description, with its ``known_die`` label and ``data_role``.

    Unlabeled materials get the role ``unknown``. One in five labeled materials is held out as
    ``test`` so that prediction accuracy can be evaluated from the result, and the rest are ``train``.
    """
    materials = spellings(components).join(
        get_forming_dies(stock), "material_id", "left"
    )
    role = (
        F.when(F.isnull("forming_die"), "unknown")
        .when(F.col("material_id") % HOLDOUT_MODULUS == 0, "test")
        .otherwise("train")
    )
    return materials.select(
        "material_id",
        role.alias("data_role"),
        F.col("forming_die").alias("known_die"),
        "usual_description",
    )


def predict_dies(materials: DataFrame) -> DataFrame:
    """Add ``predicted_die`` to every material, using a naive Bayes model fitted on the training descriptions."""
    output_cols = materials.drop("usual_description").columns
    materials = materialize(
        materials.select(
            *output_cols, _tokens(F.col("usual_description")).alias("tokens")
        )
    )
    training = materials.filter(F.col("data_role") == "train")
    if training.isEmpty():
        return materials.select(
            *output_cols, F.lit(None).cast("string").alias("predicted_die")
        )

    stages = [
        StringIndexer(inputCol="known_die", outputCol="label"),
        HashingTF(
            inputCol="tokens",
            outputCol="features",
            numFeatures=FEATURE_COUNT,
            binary=True,
        ),
        NaiveBayes(smoothing=0.01),
    ]
    indexer, hashing_tf, classifier = Pipeline(stages=stages).fit(training).stages
    predicted = F.get(F.lit(indexer.labels), F.col("prediction").cast("int"))
    return classifier.transform(hashing_tf.transform(materials)).select(
        *output_cols, predicted.alias("predicted_die")
    )


def _tokens(description: Column) -> Column:
    words = F.regexp_extract_all(
        F.upper(description), F.lit(r"\p{L}[\p{L}\p{M}0-9]*"), 0
    )
    width = parse_width(description)
    bins = [
        F.concat(F.lit(f"width/{step}/"), F.floor(F.log(width) / step).cast("string"))
        for step in WIDTH_STEPS
    ]
    return F.concat(words, F.array_compact(F.array(*bins)))
