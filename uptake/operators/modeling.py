"""Sector classifier: hold-out split, training, scoring and softmax confidences.

The classifier is an MLlib pipeline (regex word tokens and word pairs ->
hashed term counts -> multinomial naive Bayes) trained on each repository's
classifier text. Training and scoring are distributed MLlib stages; the
fitted pipeline is saved so later predictions are scored by the same model.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, NGram, RegexTokenizer, SQLTransformer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uptake.functions.sampling import uniform_key
from uptake.functions.taxonomy import SECTOR_CODES

REVIEW_BELOW = 0.5
TEST_FRACTION = 1 / 11


def holdout_split(labels: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = 7) -> DataFrame:
    """(nwo, true_naics, split): calibration rows stay 'calibration'; each training
    row is 'test' with probability ``test_fraction`` from a hash of (seed, nwo)."""
    draw = uniform_key(seed, F.col("nwo"))
    split = (
        F.when(F.col("label_set") == "calibration", F.lit("calibration"))
        .when(draw < F.lit(float(test_fraction)), F.lit("test"))
        .otherwise(F.lit("train"))
    )
    return labels.select("nwo", "true_naics", split.alias("split"))


def feature_pipeline(num_features: int = 1 << 16) -> list:
    """Text -> lower-cased word tokens and adjacent word pairs -> hashed counts.

    Hashing needs no vocabulary pass; word pairs carry most of the signal in
    short repository descriptions.
    """
    return [
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[\p{L}\p{N}]+", gaps=False,
                       toLowercase=True),
        NGram(n=2, inputCol="tokens", outputCol="pairs"),
        SQLTransformer(statement="SELECT *, concat(tokens, pairs) AS terms FROM __THIS__"),
        HashingTF(inputCol="terms", outputCol="features", numFeatures=num_features),
    ]


def fit_classifier(texts: DataFrame, split: DataFrame, smoothing: float = 0.1) -> PipelineModel:
    """Fit on the 'train' split only: multinomial naive Bayes over hashed term counts.

    Naive Bayes trains in one aggregation pass (per-class term sums), so
    its cost is one scan of the training text. The returned pipeline holds
    the sector labels in its last stage and needs no label at scoring time.
    """
    train = texts.join(split.where(F.col("split") == "train").select("nwo", "true_naics"), "nwo")
    indexer = StringIndexer(inputCol="true_naics", outputCol="label", stringOrderType="alphabetAsc").fit(train)
    features = Pipeline(stages=feature_pipeline()).fit(train)
    nb = NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial",
                    smoothing=smoothing).fit(indexer.transform(features.transform(train)))
    to_code = IndexToString(inputCol="prediction", outputCol="predicted_label", labels=indexer.labels)
    return PipelineModel(stages=[*features.stages, nb, to_code])


def _class_probabilities(model: PipelineModel, texts: DataFrame) -> DataFrame:
    """(nwo, probs) with probs aligned to SECTOR_CODES (0 for sectors never trained on)."""
    labels = model.stages[-1].getLabels()
    scored = model.transform(texts)
    probs = vector_to_array(F.col("probability"))
    index = {code: i for i, code in enumerate(labels)}
    aligned = F.array(*[probs[index[c]] if c in index else F.lit(0.0) for c in SECTOR_CODES])
    return scored.select("nwo", aligned.alias("probs"))


def score_repositories(model: PipelineModel, texts: DataFrame) -> DataFrame:
    """(nwo, predicted_naics, confidence, needs_review) for every repository text."""
    probs = _class_probabilities(model, texts)
    return probs.select("nwo", *argmax_columns(F.col("probs")))


def argmax_columns(probs: Column) -> list[Column]:
    """Sector of the largest probability (earlier sector on ties), its value, review flag."""
    top = F.array_max(probs)
    idx = F.array_position(probs, top)
    codes = F.array(*[F.lit(c) for c in SECTOR_CODES])
    return [
        F.element_at(codes, idx.cast("int")).alias("predicted_naics"),
        top.alias("confidence"),
        (top < F.lit(REVIEW_BELOW)).alias("needs_review"),
    ]


def softmax(logits: Column) -> Column:
    """Numerically stable softmax of an array of scores."""
    m = F.array_max(logits)
    exps = F.transform(logits, lambda x: F.exp(x - m))
    total = F.aggregate(exps, F.lit(0.0), lambda acc, x: acc + x)
    return F.transform(exps, lambda e: e / total)


def well_formed_scores(logits: Column, n: int = len(SECTOR_CODES)) -> Column:
    """Exactly n finite numbers."""
    finite = F.forall(logits, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    return F.coalesce(logits.isNotNull() & (F.size(logits) == n) & finite, F.lit(False))


def score_confidence(scores: DataFrame) -> tuple[DataFrame, DataFrame]:
    """class_scores -> (scored rows, quarantined rows with malformed scores).

    Each row (and so each model_version) is scored on its own. The
    predicted sector is the largest raw score, first on ties; the
    confidence is its softmax probability.
    """
    ok = well_formed_scores(F.col("logits"))
    tagged = scores.withColumn("_ok", ok)
    good = tagged.where("_ok")
    logits = F.col("logits")
    top = F.array_max(logits)
    idx = F.array_position(logits, top)
    probs = softmax(logits)
    codes = F.array(*[F.lit(c) for c in SECTOR_CODES])
    conf = F.element_at(probs, idx.cast("int"))
    scored = good.select(
        "nwo", "model_version",
        F.element_at(codes, idx.cast("int")).alias("predicted_naics"),
        conf.alias("confidence"),
        (conf < F.lit(REVIEW_BELOW)).alias("needs_review"),
    )
    bad = tagged.where(~F.col("_ok")).drop("_ok").withColumn("reason", F.lit("malformed scores"))
    return scored, bad


def latest_scores(scores: DataFrame) -> DataFrame:
    """Each repository's last well-formed scores; of several at one time, the greater model version's."""
    good = scores.where(well_formed_scores(F.col("logits")))
    return good.groupBy("nwo").agg(
        F.max_by(F.struct(*scores.columns), F.struct("scored_at", "model_version")).alias("v")).select("v.*")
