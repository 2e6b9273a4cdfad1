"""Learned views of the feedback: staff effects, label and rating models,
return risk, review themes and lexicon proposals.

Models are Spark MLlib estimators fitted on the whole table; features are
built with Spark transformers (hashed term frequencies, one-hot encodings)
so fitting and scoring stay distributed.  Hold-out sets are fixed by a hash
of the row's own content, never by random draws, so they do not change
with partitioning and never look at the label.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, IDF, Normalizer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voxdesk.functions.text import canonical_label, lower_tokens, normal_key
from voxdesk.operators.quality import small
from voxdesk.operators.scoring import text_scores
from voxdesk.schema import LANDING_COLUMNS, SENTIMENT_LABELS

HOLD_OUT_PERCENT = 20
RIDGE = 10.0
CELLS_PER_TASK = 1_000_000
TEXT_FEATURES = 1 << 14
THEMES = 8
THEME_TERMS = 4
MIN_TOKEN_ROWS = 20
PRAISE_BALANCE = 0.1  # positive minus negative share that makes a theme praise


def held_out(*cols) -> F.Column:
    """True for a fixed 20% of rows, chosen by a hash of the given columns."""
    return F.pmod(F.xxhash64(*cols), F.lit(100)) < HOLD_OUT_PERCENT


# Staff effects -------------------------------------------------------------------

def staff_rating_effects(raw: DataFrame, ridge: float = RIDGE, tol: float = 1e-8, max_sweeps: int = 1000) -> DataFrame:
    """Staff effects a of the ridge model rating ~ mu + a[staff] + b[product],
    minimising squared residuals + ridge * (sum a^2 + sum b^2).

    Rows are reduced to (staff, product) cells with a count n and a sum s of
    (rating - mu).  Given the staff effects, those of the products follow, so
    only the staff effects are solved for, by conjugate gradients; each step is
    one sweep over the cells, until every effect is within `tol` of the
    minimiser.  Raises if that takes over `max_sweeps`."""
    rows = raw.where(
        F.col("customer_support_rating").between(1, 5) & F.col("staff_email").isNotNull()
        & F.col("product_name").isNotNull()
    ).select(normal_key("staff_email").alias("staff"), "product_name", F.col("customer_support_rating").alias("r"))
    mu = rows.agg(F.avg("r")).first()[0]
    spark = raw.sparkSession
    if mu is None:
        return spark.createDataFrame([], "staff_email string, rows bigint, staff_effect double")
    cells = rows.groupBy("staff", "product_name").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("r") - F.lit(mu)).alias("s")
    ).checkpoint(eager=True)
    # Each product's cells lie together, so that no sweep has to move them.
    parts = max(spark.sparkContext.defaultParallelism, cells.count() // CELLS_PER_TASK)
    cells = cells.repartition(parts, "product_name").sortWithinPartitions("product_name").persist(StorageLevel.MEMORY_AND_DISK)
    effects = _solved_staff_effects(cells, ridge, tol, max_sweeps)
    cells.unpersist()
    return effects.select(F.col("staff").alias("staff_email"), "rows", F.col("a").alias("staff_effect"))


def _solved_staff_effects(cells: DataFrame, ridge: float, tol: float, max_sweeps: int) -> DataFrame:
    product = Window.partitionBy("product_name")

    def pull(rows: DataFrame, value: F.Column) -> DataFrame:
        """What the products, fitted to `value` of their cells, add up to per staff member."""
        fitted = rows.select("staff", "n", (F.sum(value).over(product) / (F.sum("n").over(product) + F.lit(ridge))).alias("b"))
        return fitted.groupBy("staff").agg(F.sum(F.col("n") * F.col("b")).alias("pull"))

    # Per staff member: the effect a, its weight w, what is unexplained yet, and the direction of the next step.
    staff = cells.groupBy("staff").agg(F.sum("n").alias("rows"), F.sum("s").alias("s")).join(pull(cells, F.col("s")), "staff").select(
        "staff", "rows", F.lit(0.0).alias("a"), (F.col("rows") + F.lit(ridge)).alias("w"), (F.col("s") - F.col("pull")).alias("left"))
    staff = staff.withColumn("step", F.col("left") / F.col("w")).checkpoint()
    # No effect is further off than the length of what is unexplained over the ridge.
    state = F.sum(F.col("left") * F.col("left") / F.col("w")), F.sqrt(F.sum(F.col("left") * F.col("left")))
    size, unexplained = staff.agg(*state).first()
    sweeps = 0
    while unexplained > tol * ridge:
        if sweeps == max_sweeps:
            raise RuntimeError(f"staff effects may still be off by {unexplained / ridge} after {max_sweeps} sweeps")
        sweeps += 1
        steps = small(staff.select("staff", "step"))
        pulled = pull(cells.join(steps, "staff"), F.col("n") * F.col("step")).persist()
        staff = staff.join(pulled, "staff").withColumn("turn", F.col("w") * F.col("step") - F.col("pull")).drop("pull").checkpoint()
        pulled.unpersist()
        far = F.lit(size / staff.agg(F.sum(F.col("step") * F.col("turn"))).first()[0])
        staff = staff.select("staff", "rows", (F.col("a") + far * F.col("step")).alias("a"), "w",
                             (F.col("left") - far * F.col("turn")).alias("left"), "step")
        before = size
        size, unexplained = staff.agg(*state).first()
        staff = staff.withColumn("step", F.col("left") / F.col("w") + F.lit(size / before) * F.col("step"))
    return staff


# Text features ---------------------------------------------------------------------

def _text_features(prefix: str) -> list:
    """Hashed, IDF-weighted token counts of the `_tokens` column."""
    return [
        HashingTF(inputCol="_tokens", outputCol=f"{prefix}_tf", numFeatures=TEXT_FEATURES),
        IDF(inputCol=f"{prefix}_tf", outputCol=f"{prefix}_tfidf"),
    ]


def sentiment_label_classifier(raw: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Predict the supplied sentiment label of every distinct review text.

    Features: IDF-weighted hashed words of the text and its lexicon score,
    made on the rows in place.  Training rows are rows with a usable label;
    texts in the fixed hold-out fifth are left out of training."""
    text = F.col("product_review_text")

    def described(rows: DataFrame) -> DataFrame:
        return text_scores(rows, lexicon).withColumns({
            "score": F.coalesce("sentiment_score", F.lit(0.0)), "_tokens": lower_tokens("product_review_text"),
            "held_out": held_out("product_review_text")})

    labelled = raw.select("product_review_text", canonical_label("sentiment", SENTIMENT_LABELS).alias("label_text"))
    labelled = labelled.where((F.trim(text) != "") & F.col("label_text").isNotNull())
    train = described(labelled.where(~held_out("product_review_text"))).select("label_text", "_tokens", "score")
    # Fitting reads the rows several times; their texts are cut and scored once.
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    indexer = StringIndexer(inputCol="label_text", outputCol="label", stringOrderType="alphabetAsc").fit(train)
    stages = _text_features("t") + [
        VectorAssembler(inputCols=["t_tfidf", "score"], outputCol="features"),
        LogisticRegression(family="multinomial", regParam=0.01, maxIter=20),
    ]
    model = Pipeline(stages=stages).fit(indexer.transform(train))
    train.unpersist()
    names = F.array(*[F.lit(x) for x in indexer.labels])
    texts = described(raw.select("product_review_text").where(text.isNotNull()).distinct())
    return model.transform(texts).select(
        "product_review_text",
        F.element_at(names, (F.col("prediction") + 1).cast("int")).alias("predicted_label"),
        "held_out",
    )


def _attribute_stages(categorical: list[str], numeric: list[str], text: bool) -> tuple[list, list[str]]:
    stages, inputs = [], []
    if categorical:
        # One pass indexes every categorical column.
        stages.append(StringIndexer(inputCols=categorical, outputCols=[f"{c}_ix" for c in categorical],
                                    handleInvalid="keep"))
        stages.append(OneHotEncoder(inputCols=[f"{c}_ix" for c in categorical],
                                    outputCols=[f"{c}_oh" for c in categorical], handleInvalid="keep"))
        inputs.extend(f"{c}_oh" for c in categorical)
    inputs.extend(numeric)
    if text:
        stages.extend(_text_features("t"))
        inputs.append("t_tfidf")
    return stages, inputs


def _prepared(raw: DataFrame, lexicon: DataFrame, categorical: list[str], numeric_src: list[str],
              extra: list) -> DataFrame:
    """Model inputs of each row: tokens, lexicon score, categorical text,
    numeric values with null flags, and the `extra` columns."""
    df = text_scores(raw, lexicon)
    df = df.withColumn("_tokens", F.coalesce(lower_tokens("product_review_text"), F.array().cast("array<string>")))
    for c in categorical:
        df = df.withColumn(c, F.coalesce(F.col(c).cast("string"), F.lit("(null)")))
    for c in numeric_src:
        df = df.withColumn(f"{c}_num", F.coalesce(F.col(c).cast("double"), F.lit(0.0)))
        df = df.withColumn(f"{c}_null", F.col(c).isNull().cast("double"))
    keep = ["_tokens", "score", *categorical, *[f"{c}_{x}" for c in numeric_src for x in ("num", "null")],
            *extra]
    return df.withColumn("score", F.coalesce("sentiment_score", F.lit(0.0))).select(*dict.fromkeys(keep))


def _fitted(stages: list, train: DataFrame) -> PipelineModel:
    """The stages fitted to `train`, whose rows are prepared once and kept
    meanwhile, in even parts whatever the files they come from."""
    train = train.hint("rebalance").persist(StorageLevel.MEMORY_AND_DISK)
    model = Pipeline(stages=stages).fit(train)
    train.unpersist()
    return model


RATING_CATEGORICAL = ["product_category", "product_return_status", "product_issue_type", "delivery_status",
                      "feedback_sub_category", "order_status", "store_location"]
RATING_NUMERIC = ["customer_support_rating", "customer_sentiment_score", "order_fulfillment_time"]


def rating_regressor(raw: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Predict each row's product star rating (1..5) from its text and order
    attributes.  The model is fitted on rows with a review text outside the
    fixed hold-out fifth; every rated row gets a prediction."""
    rows = raw.where(F.col("product_rating").between(1, 5))
    key_cols = [c for c in LANDING_COLUMNS if c != "product_rating"]
    rows = rows.withColumns({"held_out": held_out(*key_cols), "has_text": F.col("product_review_text").isNotNull()})
    df = _prepared(rows, lexicon, RATING_CATEGORICAL, RATING_NUMERIC, ["product_rating", "held_out", "has_text"])
    stages, inputs = _attribute_stages(RATING_CATEGORICAL, [], text=True)
    numeric = ["score"] + [f"{c}_num" for c in RATING_NUMERIC] + [f"{c}_null" for c in RATING_NUMERIC]
    stages.append(VectorAssembler(inputCols=inputs + numeric, outputCol="features"))
    stages.append(LinearRegression(featuresCol="features", labelCol="label", regParam=0.05, elasticNetParam=0.0,
                                   maxIter=15))
    train = df.where(~F.col("held_out") & F.col("has_text")).withColumn("label", F.col("product_rating").cast("double"))
    model = _fitted(stages, train)
    pred = model.transform(df)
    return pred.select(
        F.least(F.greatest(F.col("prediction"), F.lit(1.0)), F.lit(5.0)).alias("predicted_rating"),
        "product_rating", "held_out",
    )


RETURN_CATEGORICAL = ["product_category", "product_sub_category", "product_issue_type", "delivery_status",
                      "order_status", "purchase_mode", "payment_mode", "discount_applied", "store_location",
                      "feedback_category", "feedback_sub_category", "sentiment", "resolution_status"]
RETURN_NUMERIC = ["product_rating", "customer_support_rating", "order_fulfillment_time", "response_time",
                  "customer_sentiment_score"]


def return_risk_model(raw: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Probability that a row's product is returned, from order, product and
    review attributes; one row per row labelled Yes or No."""
    rows = raw.where(F.col("product_return_status").isin("Yes", "No"))
    key_cols = [c for c in LANDING_COLUMNS if c != "product_return_status"]
    rows = rows.withColumns({
        "held_out": held_out(*key_cols),
        "label": (F.col("product_return_status") == "Yes").cast("double"),
    })
    df = _prepared(rows, lexicon, RETURN_CATEGORICAL, RETURN_NUMERIC, ["label", "held_out"])
    stages, inputs = _attribute_stages(RETURN_CATEGORICAL, [], text=True)
    numeric = ["score"] + [f"{c}_num" for c in RETURN_NUMERIC] + [f"{c}_null" for c in RETURN_NUMERIC]
    stages.append(VectorAssembler(inputCols=inputs + numeric, outputCol="features"))
    stages.append(LogisticRegression(regParam=0.01, maxIter=15))
    model = _fitted(stages, df.where(~F.col("held_out")))
    pred = model.transform(df)
    return pred.select(
        vector_to_array("probability")[1].alias("return_probability"),
        F.col("label").cast("int").alias("label"),
        "held_out",
    )


def roc_auc(scored: DataFrame, score_col: str = "return_probability", label_col: str = "label") -> float:
    """Area under the ROC curve of `score_col` against a 0/1 `label_col`."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    data = scored.select(F.col(score_col).alias("rawPrediction"), F.col(label_col).cast("double").alias("label"))
    return BinaryClassificationEvaluator(metricName="areaUnderROC", numBins=0).evaluate(data)


# Themes and lexicon proposals -----------------------------------------------------

def review_topic_clusters(raw: DataFrame, k: int = THEMES, terms: int = THEME_TERMS) -> DataFrame:
    """Group reviews into k themes (k-means over normalised IDF-weighted word
    hashes) and label every feedback row with its theme, the theme's typical
    words, and whether the theme reads as praise, complaint or mixed by the
    supplied labels of its rows.  Rows without a review have no theme."""
    rows = raw.withColumn("_tokens", F.coalesce(lower_tokens("product_review_text"), F.array().cast("array<string>")))
    label = canonical_label("sentiment", SENTIMENT_LABELS)
    # Reviews cut into words, on disk: k-means needs the memory for its vectors.
    reviews = rows.where(F.trim("product_review_text") != "").select("_tokens", label.alias("label")).persist(StorageLevel.DISK_ONLY)
    model = Pipeline(stages=[
        *_text_features("t"),
        Normalizer(inputCol="t_tfidf", outputCol="features"),
        KMeans(k=k, seed=11, maxIter=40),
    ]).fit(reviews)

    # Reviews and their labels per theme and word; without a word, those of the whole theme.
    words = model.transform(reviews).select(F.col("prediction").alias("theme"), "label", F.explode(F.array_append("_tokens", F.lit(None))).alias("token"))
    counts = words.groupBy("theme", "token").agg(
        F.count(F.lit(1)).alias("count"), (F.count_if(F.col("label") == "Positive") - F.count_if(F.col("label") == "Negative")).alias("balance")).checkpoint()
    reviews.unpersist()

    # A word is typical of a theme if it is frequent there and rare elsewhere.
    typical = counts.where("token IS NOT NULL").withColumn("typical", F.col("count") * F.col("count") / F.sum("count").over(Window.partitionBy("token")))
    rank = F.row_number().over(Window.partitionBy("theme").orderBy(F.desc("typical"), "token"))
    named = typical.withColumn("rank", rank).where(F.col("rank") <= terms).groupBy("theme").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("rank", "token"))), lambda t: t["token"]), ", ").alias("theme_terms"))

    balance = F.col("balance") / F.col("count")
    kind = (F.when(balance >= PRAISE_BALANCE, F.lit("praise"))
            .when(balance <= -PRAISE_BALANCE, F.lit("complaint")).otherwise(F.lit("mixed")))
    # One row per theme.
    about = counts.where("token IS NULL").select("theme", kind.alias("theme_kind")).join(named, "theme", "left")
    themed = model.transform(rows).withColumn("theme", F.when(F.trim("product_review_text") != "", F.col("prediction")).cast("int"))
    return themed.join(F.broadcast(about), "theme", "left").select(*LANDING_COLUMNS, "theme", "theme_terms", "theme_kind")


def lexicon_expansion(raw: DataFrame, lexicon: DataFrame, min_rows: int = MIN_TOKEN_ROWS) -> DataFrame:
    """Proposed valences for words outside the lexicon found in at least
    `min_rows` reviews.

    Evidence per word: the shares of its rows whose supplied label is
    Positive or Negative, the mean supplied score, and the mean lexicon score
    of the texts it occurs in (its co-occurring scored words).  The proposal
    maps the label balance onto the lexicon's valence range, averaged with
    the co-occurrence score."""
    scored = text_scores(raw.where(F.col("product_review_text").isNotNull()), lexicon).select(
        F.array_distinct(lower_tokens("product_review_text")).alias("toks"),
        canonical_label("sentiment", SENTIMENT_LABELS).alias("label"),
        "customer_sentiment_score", "sentiment_score",
    )
    occ = scored.select(F.explode("toks").alias("token"), "label", "customer_sentiment_score", "sentiment_score")
    known = lexicon.select(F.lower("token").alias("token")).distinct()
    occ = occ.join(small(known), "token", "left_anti").where(F.col("token").rlike("[a-z]"))
    per = occ.groupBy("token").agg(
        F.count(F.lit(1)).alias("rows"),
        (F.count_if(F.col("label") == "Positive") / F.count(F.lit(1))).alias("positive_share"),
        (F.count_if(F.col("label") == "Negative") / F.count(F.lit(1))).alias("negative_share"),
        F.avg("customer_sentiment_score").alias("mean_supplied_score"),
        F.avg("sentiment_score").alias("mean_cooccurring_score"),
    ).where(F.col("rows") >= min_rows)
    max_valence = lexicon.where(F.col("kind") == "valence").agg(F.max(F.abs("weight"))).first()[0] or 4.0
    balance = (F.col("positive_share") - F.col("negative_share")) * F.lit(max_valence)
    proposal = (balance + F.col("mean_cooccurring_score") * F.lit(max_valence)) / F.lit(2.0)
    return per.withColumn("proposed_valence", F.round(proposal, 3))
