"""Category imputation for products missing from the ERP category list."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    expr,
    isnull,
    lit,
    regexp_extract_all,
    when,
)

from smelthouse.functions.text import lower_ascii

# Terms are hashed so that model size doesn't grow with the vocabulary.
_NUM_HASH_FEATURES = 1 << 15


def impute_categories(products: DataFrame, holdout_every: int = 5) -> DataFrame:
    """Predict a category for every row of the product dimension using naive Bayes.

    Features are the words in the product name, the product line and the log-bucketed cost. ``role``
    marks whether a row was used for training (``train``), held out for evaluation (``holdout``)
    or has no known category (``unlabeled``).
    """
    role = (
        when(isnull("category"), "unlabeled")
        .when(col("product_key") % holdout_every == 0, "holdout")
        .otherwise("train")
    )
    name_terms = regexp_extract_all(
        lower_ascii("product_name"), lit(r"[\p{L}\p{M}]{2,}"), 0
    )
    attribute_terms = expr(
        "array(concat_ws('=', 'line', product_line),"
        " concat_ws('=', 'cost', floor(2 * log1p(abs(double(product_cost))))))"
    )
    terms = array_union(coalesce(name_terms, array()), attribute_terms)
    tokenized = products.select(
        "product_key", "category", role.alias("role"), terms.alias("terms")
    )
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=_NUM_HASH_FEATURES
    )
    features_df = hashing_tf.transform(tokenized)
    train_df = features_df.filter(col("role") == "train")

    indexer = StringIndexer(inputCol="category", outputCol="label").fit(train_df)
    if indexer.labels:
        model = NaiveBayes(smoothing=0.05).fit(indexer.transform(train_df))
        label_decoder = IndexToString(
            inputCol="prediction", outputCol="predicted_category", labels=indexer.labels
        )
        predictions = label_decoder.transform(model.transform(features_df))
    else:
        predictions = features_df.withColumn(
            "predicted_category", lit(None).cast("string")
        )
    return predictions.select("product_key", "category", "role", "predicted_category")
