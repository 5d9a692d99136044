"""A bag-of-words text classifier built on MLlib. Naive Bayes is fitted from counts, so it needs only a few scans."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer, RegexTokenizer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, array_position, coalesce, col, get, lit

from modelyard.functions.arrays import argmax
from modelyard.operators.preparation import MAX_CATEGORIES
from modelyard.sources.small import collect_at_most, create_local_dataframe
from modelyard.sources.workspace import materialize_to_parquet

# Matches a word with its combining marks, a single symbol such as an emoji, or an empty end-of-text token.
TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+|[\p{S}\p{P}]|\z"
HASH_WIDTH = 2**20


@dataclass(frozen=True)
class TextClassifier:
    """A fitted MLlib pipeline and the mapping from its class indices to the original labels."""

    stages: PipelineModel
    labels: Sequence[int]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        text_col: str,
        label_col: str,
        n_buckets: int = HASH_WIDTH,
    ) -> "TextClassifier":
        """Fit the classifier on texts with integer labels. Null texts are treated as empty.

        Tokens are hashed into ``n_buckets`` buckets to bound the model size. A large vocabulary causes collisions
        rather than dropped tokens, and there is no minimum document frequency. Only non-empty buckets become
        features, so smoothing does not depend on the number of buckets.
        """
        class_counts = dict(
            collect_at_most(
                train_df.groupBy(label_col).count(), MAX_CATEGORIES, "classes"
            )
        )
        if not class_counts:
            raise ValueError("there are no rows to fit")
        bucket_expr = (
            f"transform(_tokens, token -> string(pmod(xxhash64(token), {n_buckets:d})))"
        )
        stages = [
            RegexTokenizer(
                inputCol="_text",
                outputCol="_tokens",
                pattern=TOKEN_PATTERN,
                gaps=False,
                minTokenLength=0,
            ),
            SQLTransformer(
                statement=f"SELECT *, {bucket_expr} AS _slots FROM __THIS__"
            ),
            CountVectorizer(
                inputCol="_slots", outputCol="_counts", vocabSize=n_buckets, binary=True
            ),
            NaiveBayes(
                featuresCol="_counts",
                labelCol="_label",
                probabilityCol="_probs",
                predictionCol="",
                rawPredictionCol="",
            ),
        ]
        label_index = array_position(lit(sorted(class_counts)), col(label_col)) - 1
        input_df = train_df.select(
            coalesce(text_col, lit("")).alias("_text"), label_index.alias("_label")
        )
        return cls(Pipeline(stages=stages).fit(input_df), sorted(class_counts))

    def classify(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add the most probable label as ``prediction`` and its probability as ``confidence``."""
        scored_df = self.stages.transform(
            df.withColumn("_text", coalesce(text_col, lit("")))
        )
        return scored_df.withColumn("_probs", vector_to_array("_probs")).select(
            *df.columns,
            get(lit(list(self.labels)), argmax("_probs")).alias("prediction"),
            array_max("_probs").alias("confidence"),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory."""
        self.stages.save(f"{path}/stages")
        materialize_to_parquet(
            create_local_dataframe(spark, [[self.labels]], "labels array<int>"),
            f"{path}/labels",
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TextClassifier":
        """Load a model written by ``save``."""
        return cls(
            PipelineModel.load(f"{path}/stages"),
            spark.read.parquet(f"{path}/labels").first().labels,
        )
