"""Allow or block URLs using explicit rules, falling back to a trained classifier."""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.llm.columns import temp_column_name

ALLOW, BLOCK = "allow", "block"
NGRAM_SIZES = (3, 4, 5)
NUM_FEATURES = 1 << 18

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def train_url_classifier(
    labelled_urls: DataFrame, reg_param: float = 0.003, max_iter: int = 25
) -> LogisticRegressionModel | None:
    """Fit a logistic regression on hashed character n-grams from ``(url, blocked)`` rows.

    Rows containing a null are dropped. Returns None unless both classes are present.
    """
    examples = labelled_urls.select(
        "url", F.col("blocked").cast("double").alias("label")
    ).dropna()
    if examples.select("label").distinct().count() < 2:
        return None
    estimator = LogisticRegression(
        regParam=reg_param, maxIter=max_iter, standardization=False
    )
    return estimator.fit(_add_ngram_features(_with_host_and_path(examples), "features"))


def classify_urls(
    pages: DataFrame,
    model: LogisticRegressionModel | None,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``block_score`` and ``verdict`` to rows with a ``url``.

    The longest matching rule applies, with ties going to the first listed. If no rule matches, a
    URL is blocked when the model's probability exceeds the threshold. A URL that is null or lacks
    ``://`` gets an empty host and path and a score of 0; without a model all scores are 0. Each
    row, including duplicates, is classified independently on its full host and path. Existing
    columns with the output names are overwritten; others pass through.
    """
    host, path = F.col("host"), F.col("path")
    longest_first = sorted(rules, key=lambda rule: -len(rule.name))

    def get_matching_rule_field(field: str) -> Column:
        cases = [
            F.when(rule.fits(host, path), getattr(rule, field))
            for rule in longest_first
        ]
        return F.coalesce(*cases, F.lit(None).cast("string"))

    scored = _add_block_score(_with_host_and_path(pages), model)
    model_verdict = F.when(F.col("block_score") > threshold, BLOCK).otherwise(ALLOW)
    verdict = F.coalesce(get_matching_rule_field("verdict"), model_verdict)
    return scored.withColumns(
        {"rule": get_matching_rule_field("name"), "verdict": verdict}
    )


def _with_host_and_path(df: DataFrame) -> DataFrame:
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host, path = (
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    lowercase_host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return df.withColumns({"host": lowercase_host, "path": path})


def _add_ngram_features(df: DataFrame, output_col: str) -> DataFrame:
    """Add hashed character n-grams of the host and path.

    N-grams cover only one word and its delimiters, and numbers are normalised to 0, so features
    generalise across URLs.
    """
    words = F.regexp_replace(
        F.lower(F.concat_ws(" ", "host", "path")), r"[^\p{L}0-9]+", " "
    )
    normalised = F.concat(
        F.lit(" "), F.regexp_replace(words, "[0-9]+", "0"), F.lit(" ")
    )
    ngram_patterns = [F.lit(f"(?=(.[^ ]{{{size - 2}}}.))") for size in NGRAM_SIZES]
    ngram_arrays = [
        F.regexp_extract_all(normalised, pattern, 1) for pattern in ngram_patterns
    ]
    ngrams_col = temp_column_name()
    hasher = HashingTF(
        numFeatures=NUM_FEATURES, binary=True, inputCol=ngrams_col, outputCol=output_col
    )
    return hasher.transform(df.withColumn(ngrams_col, F.concat(*ngram_arrays))).drop(
        ngrams_col
    )


def _add_block_score(df: DataFrame, model: LogisticRegressionModel | None) -> DataFrame:
    if model is None:
        return df.withColumn("block_score", F.lit(0.0))
    features_col = temp_column_name()
    probability_col = temp_column_name()
    param_map = {
        model.featuresCol: features_col,
        model.probabilityCol: probability_col,
        model.rawPredictionCol: "",
        model.predictionCol: "",
    }
    scored = model.transform(_add_ngram_features(df, features_col), param_map)
    score = F.when(F.concat("host", "path") == "", 0.0).otherwise(
        vector_to_array(F.col(probability_col))[1]
    )
    return scored.withColumn("block_score", score).drop(features_col, probability_col)
