"""Model fitting and evaluation jobs on Spark ML: regressions, classifiers, clustering, mining, metrics.

Every estimator is Spark's own (``pyspark.ml``), fitted on the executors.
Only fitted parameters and metric rows, whose size does not depend on the
row count, are brought to the driver.  Training/test splits are derived
from a hash of a row key, so they are repeatable whatever the partitioning.
"""

from __future__ import annotations

import logging
import math
from multiprocessing.pool import ThreadPool

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier, LinearSVC, LogisticRegression,
                                       MultilayerPerceptronClassifier, OneVsRest, RandomForestClassifier)
from pyspark.ml.clustering import BisectingKMeans, GaussianMixture, KMeans
from pyspark.ml.evaluation import MulticlassClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import OneHotEncoder, QuantileDiscretizer, StringIndexer, VectorAssembler
from pyspark.ml.fpm import FPGrowth, PrefixSpan
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.ml.regression import (AFTSurvivalRegression, DecisionTreeRegressor, GBTRegressor,
                                   GeneralizedLinearRegression, IsotonicRegression,
                                   LinearRegression, RandomForestRegressor)
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablework.operators.ordered import top_k_per_key
from tablework.operators.products import largest_products
from tablework.operators.relational import consecutive_index, hash_unit
from tablework.plans.charges import poisson_one
from tablework.session import cut_lineage, store_figures
from tablework.sources.tables import read_table

log = logging.getLogger(__name__)

PRICE_FEATURES = ["l_quantity", "l_discount", "l_tax"]


def _terms(spark: SparkSession, names: list[str], intercept: float, coefs) -> DataFrame:
    rows = [("intercept", float(intercept))] + [(n, float(c)) for n, c in zip(names, coefs)]
    return spark.createDataFrame(rows, "term string, coefficient double")


def lineitem_features(spark: SparkSession, folder: str, features=PRICE_FEATURES) -> DataFrame:
    li = read_table(spark, folder, "lineitem").select("l_extendedprice", *features).dropna()
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(li)


def lineitem_price_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Ordinary least squares of line price on quantity, discount and tax (normal equations)."""
    data = lineitem_features(spark, folder)
    lr = LinearRegression(labelCol="l_extendedprice", solver="normal", regParam=0.0, standardization=False)
    model = lr.fit(data)
    store_figures(spark, "price-regression", {"rmse": model.summary.rootMeanSquaredError, "r2": model.summary.r2})
    return _terms(spark, PRICE_FEATURES, model.intercept, model.coefficients)


def quantity_poisson_glm(spark: SparkSession, folder: str) -> DataFrame:
    """Poisson regression with log link of line quantity on discount and tax (IRLS).

    Rows with equal discount and tax enter as one, weighted by their number, with their mean quantity; the maximum is the same.
    The predictors are centred: else rounding errors of large sums exceed the tolerance, and the steps never end.
    """
    names = ["l_discount", "l_tax"]
    li = read_table(spark, folder, "lineitem").select("l_quantity", *names).dropna()
    rows = li.groupBy(*names).agg(F.avg("l_quantity").alias("l_quantity"), F.count("*").cast("double").alias("n")).persist(
        StorageLevel.MEMORY_AND_DISK)
    centre = rows.agg(*[F.sum(F.col(c) * F.col("n")) / F.sum("n") for c in names]).first()
    centred = rows.select("l_quantity", "n", *[(F.col(c) - F.lit(m)).alias(c) for c, m in zip(names, centre)])
    data = VectorAssembler(inputCols=names, outputCol="features").transform(centred)
    glm = GeneralizedLinearRegression(family="poisson", link="log", labelCol="l_quantity", weightCol="n", maxIter=100,
                                      tol=1e-10, regParam=0.0)
    model = glm.fit(data)
    rows.unpersist()
    return _terms(spark, names, model.intercept - sum(c * m for c, m in zip(model.coefficients, centre)), model.coefficients)


def price_isotonic_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Non-decreasing least-squares fit of line price against quantity, at every distinct quantity."""
    li = read_table(spark, folder, "lineitem").select(F.col("l_quantity").alias("quantity"),
                                                      F.col("l_extendedprice").alias("label")).dropna()
    model = IsotonicRegression(featuresCol="quantity", labelCol="label", isotonic=True).fit(li)
    qs = li.select("quantity").distinct()
    return model.transform(qs).select("quantity", F.col("prediction").alias("fitted"))


def _split(df: DataFrame, key, test_share: float = 0.2, seed: str = "model"):
    u = hash_unit(key, seed=seed)
    return df.where(u >= test_share), df.where(u < test_share)


PRICE_BINS = [f"{name}_bin" for name in PRICE_FEATURES]


def price_cells(lines: DataFrame, trees: int, test_share: float = 0.2) -> DataFrame:
    """Order lines whose predictors lie in the same bins as one row ``(sample, features, weight, label, variance)``.

    ``weight`` is their number, ``label`` and ``variance`` are those of their prices.  Sample -1 holds the test rows, sample 0 the
    training rows, and samples 1 to ``trees`` are bootstraps of the training rows, each drawn row by row.  Up to 100 bins of each
    predictor bound the number of cells, however many rows there are.
    """
    bins = QuantileDiscretizer(numBuckets=100, inputCols=PRICE_FEATURES, outputCols=PRICE_BINS).fit(lines)
    in_test = hash_unit(F.concat_ws("/", "l_orderkey", "l_linenumber", "l_extendedprice"), seed="model") < test_share
    samples = F.when(in_test, F.array(F.lit(-1))).otherwise(F.sequence(F.lit(0), F.lit(trees)))
    drawn = (bins.transform(lines).select("l_extendedprice", *PRICE_BINS, F.explode(samples).alias("sample")).withColumn("u", F.rand(7))
             .withColumn("w", F.when(F.col("sample") < 1, 1).otherwise(poisson_one(F.col("u")))))
    cells = drawn.groupBy("sample", *PRICE_BINS).agg(
        F.sum("w").alias("weight"), (F.sum(F.col("w") * F.col("l_extendedprice")) / F.nullif(F.sum("w"), F.lit(0))).alias("label"),
        F.var_pop("l_extendedprice").alias("variance")).where("weight > 0")
    for name in PRICE_BINS:
        cells = cells.withMetadata(name, {})  # bins are numbers in order here, not categories
    return VectorAssembler(inputCols=PRICE_BINS, outputCol="features").transform(cells).drop(*PRICE_BINS)


def tree_regressors(spark: SparkSession, folder: str, trees: int = 20) -> DataFrame:
    """Decision tree, random forest and boosted trees for line price; test RMSE and R2 per model.

    Trees only ask in which bin a predictor lies, so they are fitted to weighted cells of rows: the best splits are the same.
    """
    lines = read_table(spark, folder, "lineitem").select("l_orderkey", "l_linenumber", "l_extendedprice", *PRICE_FEATURES).dropna()
    # The models read the cells many times: no more parts than tasks that run at once.
    cells = price_cells(lines, trees).coalesce(spark.sparkContext.defaultParallelism).persist(StorageLevel.MEMORY_AND_DISK)
    # Two prices with the mean and the variance of a cell have the same squared errors as all of its rows.
    test = cells.where("sample = -1").withColumn("label", F.explode(F.expr("array(label - sqrt(variance), label + sqrt(variance))")))
    estimators = [(0, GBTRegressor(weightCol="weight", maxIter=20, maxDepth=4, seed=7)),
                  (0, DecisionTreeRegressor(weightCol="weight", maxDepth=6))]
    estimators += [(sample, RandomForestRegressor(weightCol="weight", numTrees=1, bootstrap=False, featureSubsetStrategy="onethird",
                                                  maxDepth=6, seed=sample, predictionCol=f"tree_{sample}"))
                   for sample in range(1, trees + 1)]

    def fitted(sample: int, estimator):
        return estimator.fit(cells.where(F.col("sample") == sample))

    cells.count()  # stores the cells before several fits ask for them at once
    with ThreadPool(8) as pool:
        boosted, tree, *forest = pool.starmap(inheritable_thread_target(spark)(fitted), estimators)
    votes = PipelineModel(forest).transform(test)
    mean_vote = sum(F.col(model.getPredictionCol()) for model in forest) / trees
    rows = []
    for name, pred in [("decision_tree", tree.transform(test)), ("random_forest", votes.withColumn("prediction", mean_vote)),
                       ("boosted_trees", boosted.transform(test))]:
        ev = RegressionEvaluator(weightCol="weight")
        rows.append((name, ev.evaluate(pred, {ev.metricName: "rmse"}), ev.evaluate(pred, {ev.metricName: "r2"})))
    cells.unpersist()
    return spark.createDataFrame(rows, "model string, rmse double, r2 double")


def price_prediction_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """MSE, RMSE, MAE, R2 and explained variance of quantity x list price against the line price."""
    li = read_table(spark, folder, "lineitem").select("l_partkey", "l_quantity", "l_extendedprice")
    part = read_table(spark, folder, "part").select(F.col("p_partkey").alias("l_partkey"), "p_retailprice")
    pairs = li.join(part, "l_partkey").select(F.col("l_extendedprice").alias("y"),
                                              (F.col("l_quantity") * F.col("p_retailprice")).alias("p"))
    m = pairs.agg(F.avg("y").alias("my")).first()["my"]
    y, p = F.col("y"), F.col("p")
    return pairs.agg(F.avg((p - y) ** 2).alias("mse"), F.sqrt(F.avg((p - y) ** 2)).alias("rmse"),
                     F.avg(F.abs(p - y)).alias("mae"),
                     (1 - F.sum((y - p) ** 2) / F.sum((y - F.lit(m)) ** 2)).alias("r2"),
                     F.avg((p - F.lit(m)) ** 2).alias("explained_variance"))


PRICE_PREDICTION_METRICS_SQL = """
WITH p AS (SELECT l.l_extendedprice AS y, l.l_quantity * pt.p_retailprice AS p
           FROM lineitem l JOIN part pt ON l.l_partkey = pt.p_partkey),
     m AS (SELECT AVG(y) AS my FROM p)
SELECT AVG((p - y) * (p - y)) AS mse, sqrt(AVG((p - y) * (p - y))) AS rmse, AVG(abs(p - y)) AS mae,
       1 - SUM((y - p) * (y - p)) / SUM((y - my) * (y - my)) AS r2, AVG((p - my) * (p - my)) AS explained_variance
FROM p, m
"""


def embedding_vectors(spark: SparkSession, folder: str) -> DataFrame:
    e = read_table(spark, folder, "embeddings").where(F.col("embedding").isNotNull() & F.col("label").isNotNull())
    return e.select("vec_id", "label", array_to_vector(F.col("embedding").cast("array<double>")).alias("features"))


def embedding_logistic(spark: SparkSession, folder: str, penalty: float = 0.005) -> DataFrame:
    """Binary logistic regression (class 0 vs rest) minimising mean log-loss + penalty * |w|^2."""
    data = embedding_vectors(spark, folder).withColumn("y", (F.col("label") == 0).cast("double"))
    lr = LogisticRegression(labelCol="y", regParam=2 * penalty, elasticNetParam=0.0, standardization=False,
                            maxIter=1000, tol=1e-12)
    model = lr.fit(data)
    dim = len(model.coefficients)
    return _terms(spark, [f"w{i}" for i in range(dim)], model.intercept, model.coefficients)


def embedding_svm(spark: SparkSession, folder: str) -> DataFrame:
    """Linear SVM separating class 0 from the rest; prediction and margin per embedding."""
    data = embedding_vectors(spark, folder).withColumn("y", (F.col("label") == 0).cast("double"))
    model = LinearSVC(labelCol="y", regParam=0.01, maxIter=200).fit(data)
    out = model.transform(data)
    return out.select("vec_id", F.col("y").cast("int").alias("is_class0"), F.col("prediction").cast("int"),
                      vector_to_array("rawPrediction")[1].alias("margin"))


def embedding_kmeans(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Flat and bisecting k-means assignments, distance to the own centre, and each model's cost."""
    data = embedding_vectors(spark, folder)
    flat = KMeans(k=k, seed=11, maxIter=50).fit(data)
    bis = BisectingKMeans(k=k, seed=11, maxIter=50).fit(data)
    cost_flat, cost_bis = flat.summary.trainingCost, bis.summary.trainingCost
    out = bis.transform(flat.transform(data).withColumnRenamed("prediction", "kmeans_cluster"))
    return out.select("vec_id", "kmeans_cluster", F.col("prediction").alias("bisecting_cluster"),
                      F.lit(cost_flat).alias("kmeans_cost"), F.lit(cost_bis).alias("bisecting_cost"))


def embedding_mixture(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Gaussian mixture soft assignments of the embeddings."""
    data = embedding_vectors(spark, folder)
    model = GaussianMixture(k=k, seed=5, maxIter=50).fit(data)
    return model.transform(data).select("vec_id", "prediction", vector_to_array("probability").alias("probability"))


def _class_metrics(pred: DataFrame, label: str) -> tuple[float, float]:
    ev = MulticlassClassificationEvaluator(labelCol=label)
    return ev.evaluate(pred, {ev.metricName: "accuracy"}), ev.evaluate(pred, {ev.metricName: "f1"})


def tree_classifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Tree, forest (all labels) and boosted trees (class 0 vs rest): held-out accuracy and F1."""
    data = embedding_vectors(spark, folder).withColumn("y", F.col("label").cast("double")).withColumn(
        "is0", (F.col("label") == 0).cast("double"))
    train, test = _split(data, "vec_id")
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    rows = []
    for name, est, lab in [("decision_tree", DecisionTreeClassifier(labelCol="y", maxDepth=8, seed=3), "y"),
                           ("random_forest", RandomForestClassifier(labelCol="y", numTrees=30, seed=3), "y"),
                           ("boosted_trees_class0", GBTClassifier(labelCol="is0", maxIter=20, seed=3), "is0")]:
        acc, f1 = _class_metrics(est.fit(train).transform(test), lab)
        rows.append((name, acc, f1))
    train.unpersist()
    return spark.createDataFrame(rows, "model string, accuracy double, f1 double")


def perceptron_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Feed-forward network (64-32-classes) of embedding labels; held-out predictions."""
    data = embedding_vectors(spark, folder).withColumn("y", F.col("label").cast("double"))
    dim = len(data.select("features").first()[0])
    classes = int(data.agg(F.max("label")).first()[0]) + 1
    train, test = _split(data, "vec_id")
    model = MultilayerPerceptronClassifier(labelCol="y", layers=[dim, 32, classes], maxIter=200, seed=9).fit(train)
    pred = model.transform(test)
    acc, _ = _class_metrics(pred, "y")
    log.info("perceptron held-out accuracy %.4f", acc)
    return pred.select("vec_id", "label", F.col("prediction").cast("int").alias("prediction"))


def brand_itemsets(spark: SparkSession, folder: str, support: float = 0.01) -> DataFrame:
    """Frequent sets of part brands bought together in one order (FP-growth)."""
    li = read_table(spark, folder, "lineitem").select("l_orderkey", "l_partkey")
    part = read_table(spark, folder, "part").select(F.col("p_partkey").alias("l_partkey"), "p_brand")
    baskets = (li.join(part, "l_partkey").where(F.col("p_brand").isNotNull())
               .groupBy("l_orderkey").agg(F.collect_set("p_brand").alias("items")))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=1.0).fit(baskets)
    return model.freqItemsets.select(F.sort_array("items").alias("items"), F.col("freq").cast("bigint"))


def part_ranking_metrics(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Precision@5, MAP and NDCG@10 of recommending the global best sellers to every customer.

    The recommended list is the same for everyone (k parts, broadcast), so
    only each customer's hits among those k parts and the size of its
    relevant set are needed; no per-customer list is ever collected.
    """
    orders = read_table(spark, folder, "orders").select("o_orderkey", "o_custkey")
    li = read_table(spark, folder, "lineitem").select("l_orderkey", "l_partkey", "l_quantity")
    top = (li.groupBy("l_partkey").agg(F.sum("l_quantity").alias("q"))
           .orderBy(F.col("q").desc(), F.col("l_partkey").asc()).limit(k))
    ranked = top.select("l_partkey", F.row_number().over(Window.orderBy(F.col("q").desc(), F.col("l_partkey"))).alias("pos"))
    relevant = (li.join(orders, li.l_orderkey == orders.o_orderkey).where(F.col("o_custkey").isNotNull())
                .select("o_custkey", "l_partkey").where(F.col("l_partkey").isNotNull()).distinct())
    sizes = relevant.groupBy("o_custkey").agg(F.count("*").alias("n_rel"))
    hits = relevant.join(F.broadcast(ranked), "l_partkey")
    w = Window.partitionBy("o_custkey").orderBy("pos")
    hits = hits.withColumn("hit_no", F.row_number().over(w))
    per_hit = hits.groupBy("o_custkey").agg(
        F.count_if(F.col("pos") <= 5).alias("h5"),
        F.sum(F.col("hit_no") / F.col("pos")).alias("ap_sum"),
        F.sum(F.lit(1.0) / F.log2(F.col("pos") + 1)).alias("dcg"))
    per = sizes.join(per_hit, "o_custkey", "left").fillna(0, subset=["h5", "ap_sum", "dcg"])
    ideal = F.aggregate(F.sequence(F.lit(1), F.least(F.col("n_rel"), F.lit(k)).cast("int")), F.lit(0.0),
                        lambda acc, i: acc + F.lit(1.0) / F.log2(i + 1))
    per = per.select((F.col("h5") / 5.0).alias("p5"), (F.col("ap_sum") / F.col("n_rel")).alias("ap"),
                     (F.col("dcg") / ideal).alias("ndcg"))
    return per.agg(F.avg("p5").alias("precision_at_5"), F.avg("ap").alias("map"), F.avg("ndcg").alias("ndcg_at_10"))


PART_RANKING_METRICS_SQL = """
WITH top AS (SELECT l_partkey, ROW_NUMBER() OVER (ORDER BY SUM(l_quantity) DESC, l_partkey) AS pos
             FROM lineitem GROUP BY l_partkey ORDER BY SUM(l_quantity) DESC, l_partkey LIMIT 10),
     rel AS (SELECT DISTINCT o.o_custkey, l.l_partkey FROM lineitem l JOIN orders o ON l.l_orderkey = o.o_orderkey
             WHERE o.o_custkey IS NOT NULL AND l.l_partkey IS NOT NULL),
     sz AS (SELECT o_custkey, COUNT(*) AS n FROM rel GROUP BY o_custkey),
     h AS (SELECT r.o_custkey, t.pos, ROW_NUMBER() OVER (PARTITION BY r.o_custkey ORDER BY t.pos) AS hit
           FROM rel r JOIN top t ON r.l_partkey = t.l_partkey),
     ph AS (SELECT o_custkey, COUNT(*) FILTER (WHERE pos <= 5) AS h5, SUM(hit / pos) AS ap, SUM(1.0 / log2(pos + 1)) AS dcg
            FROM h GROUP BY o_custkey),
     per AS (SELECT COALESCE(ph.h5, 0) / 5.0 AS p5, COALESCE(ph.ap, 0) / sz.n AS ap,
                    COALESCE(ph.dcg, 0) / (SELECT SUM(1.0 / log2(i + 1)) FROM range(1, LEAST(sz.n, 10) + 1) t(i)) AS ndcg
             FROM sz LEFT JOIN ph ON sz.o_custkey = ph.o_custkey)
SELECT AVG(p5) AS precision_at_5, AVG(ap) AS map, AVG(ndcg) AS ndcg_at_10 FROM per
"""


def part_recommendations(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Implicit-feedback ALS on customer-part purchase quantities; top ``k`` parts per customer."""
    orders = read_table(spark, folder, "orders").select("o_orderkey", "o_custkey")
    li = read_table(spark, folder, "lineitem").select("l_orderkey", "l_partkey", "l_quantity")
    ratings = (li.join(orders, li.l_orderkey == orders.o_orderkey)
               .where(F.col("o_custkey").isNotNull() & F.col("l_partkey").isNotNull()
                      & F.col("l_quantity").isNotNull() & ~F.isnan("l_quantity"))
               .groupBy("o_custkey", "l_partkey").agg(F.sum("l_quantity").alias("qty"))
               .select(F.col("o_custkey").cast("int").alias("user"), F.col("l_partkey").cast("int").alias("item"),
                       F.col("qty").cast("float").alias("rating")))
    als = ALS(userCol="user", itemCol="item", ratingCol="rating", implicitPrefs=True, rank=10, maxIter=10,
              regParam=0.1, seed=13, coldStartStrategy="drop")
    model = als.fit(ratings)
    return largest_products(model.userFactors, model.itemFactors, k).select(
        F.col("user").alias("o_custkey"), "rank", F.col("item").alias("p_partkey"), F.col("score").cast("double"))


def daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, order count and weekend flag per calendar day of the orders."""
    o = read_table(spark, folder, "orders").select("o_orderdate", "o_totalprice").where(F.col("o_orderdate").isNotNull())
    d = o.groupBy(F.to_date("o_orderdate").alias("day")).agg(
        F.sum("o_totalprice").alias("revenue"), F.count("*").alias("orders"))
    return d.withColumn("weekend", F.dayofweek("day").isin(1, 7).cast("int"))


def sales_forecast(spark: SparkSession, folder: str, train_share: float = 0.6) -> DataFrame:
    """Linear model of daily revenue on order count and weekend flag, trained on a hashed 60 % of days."""
    days = daily_sales(spark, folder).withColumn("in_train", hash_unit("day", seed="sales") < train_share)
    assembled = VectorAssembler(inputCols=["orders", "weekend"], outputCol="features").transform(days)
    model = LinearRegression(labelCol="revenue", solver="normal", regParam=0.0).fit(assembled.where("in_train"))
    pred = model.transform(assembled)
    test = pred.where(~F.col("in_train"))
    rmse = test.agg(F.sqrt(F.avg((F.col("prediction") - F.col("revenue")) ** 2))).first()[0]
    figures = {} if rmse is None else {"test rmse": rmse}
    scenarios = spark.createDataFrame([(100, 0), (100, 1)], "orders long, weekend int")
    for r in model.transform(VectorAssembler(inputCols=["orders", "weekend"], outputCol="features")
                             .transform(scenarios)).collect():
        figures[f"revenue for {r['orders']} orders, weekend {r['weekend']}"] = r["prediction"]
    store_figures(spark, "sales-forecast", figures)
    return pred.select("day", F.col("revenue").cast("double"), "orders", "weekend", "in_train", "prediction")


def sales_model_search(spark: SparkSession, folder: str) -> DataFrame:
    """Three-fold cross-validation over two feature sets and two iteration limits; the winner's scores."""
    days = daily_sales(spark, folder)
    assembler = VectorAssembler(outputCol="features")
    lr = LinearRegression(labelCol="revenue")
    grid = (ParamGridBuilder().addGrid(assembler.inputCols, [["orders"], ["orders", "weekend"]])
            .addGrid(lr.maxIter, [5, 50]).build())
    cv = CrossValidator(estimator=Pipeline(stages=[assembler, lr]), estimatorParamMaps=grid,
                        evaluator=RegressionEvaluator(labelCol="revenue"), numFolds=3, seed=17)
    model = cv.fit(days)
    rows = []
    for params, metric in zip(grid, model.avgMetrics):
        named = {p.name: v for p, v in params.items()}
        rows.append((",".join(named["inputCols"]), int(named["maxIter"]), float(metric)))
    best = min(rows, key=lambda r: r[2])
    return spark.createDataFrame([r + (r == best,) for r in rows],
                                 "features string, max_iter int, cv_rmse double, best boolean")


def event_day_sets(spark: SparkSession, folder: str) -> DataFrame:
    ev = read_table(spark, folder, "events").select("user_id", "ts", "event_type").where(
        F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    return ev.groupBy("user_id", F.to_date("ts").alias("day")).agg(
        F.array_sort(F.collect_set("event_type")).alias("types"))


def event_multilabel_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Micro precision/recall/F1, Hamming loss and subset accuracy of "same types as yesterday"."""
    sets = event_day_sets(spark, folder)
    prev = sets.select("user_id", F.date_add("day", 1).alias("day"), F.col("types").alias("pred"))
    pairs = sets.join(prev, ["user_id", "day"], "left").select(
        "types", F.coalesce("pred", F.array().cast("array<string>")).alias("pred"))
    n_types = read_table(spark, folder, "events").select("event_type").where(
        F.col("event_type").isNotNull()).distinct().count()
    inter = F.size(F.array_intersect("types", "pred"))
    agg = pairs.agg(F.sum(inter).alias("tp"), F.sum(F.size("pred")).alias("np"), F.sum(F.size("types")).alias("nt"),
                    F.sum(F.size("types") + F.size("pred") - 2 * inter).alias("sym"), F.count("*").alias("n"),
                    F.count_if(F.array_sort("types") == F.array_sort("pred")).alias("eq"))
    p = F.col("tp") / F.col("np")
    r = F.col("tp") / F.col("nt")
    return agg.select(p.alias("micro_precision"), r.alias("micro_recall"),
                      (2 * F.col("tp") / (F.col("np") + F.col("nt"))).alias("micro_f1"),
                      (F.col("sym") / (F.col("n") * F.lit(n_types))).alias("hamming_loss"),
                      (F.col("eq") / F.col("n")).alias("subset_accuracy"))


EVENT_MULTILABEL_METRICS_SQL = """
WITH s AS (SELECT user_id, CAST(ts AS DATE) AS day, list_sort(list_distinct(list(event_type))) AS types
           FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2),
     p AS (SELECT a.types, COALESCE(b.types, []) AS pred FROM s a
           LEFT JOIN s b ON a.user_id = b.user_id AND b.day = a.day - 1),
     m AS (SELECT SUM(len(list_intersect(types, pred))) AS tp, SUM(len(pred)) AS np, SUM(len(types)) AS nt,
                  SUM(len(types) + len(pred) - 2 * len(list_intersect(types, pred))) AS sym, COUNT(*) AS n,
                  COUNT(*) FILTER (WHERE types = list_sort(pred)) AS eq FROM p),
     l AS (SELECT COUNT(DISTINCT event_type) AS nl FROM events)
SELECT tp / np AS micro_precision, tp / nt AS micro_recall, 2 * tp / (np + nt) AS micro_f1,
       sym / (n * nl) AS hamming_loss, eq / n AS subset_accuracy FROM m, l
"""


def event_sequences(spark: SparkSession, folder: str, support: float = 0.1, max_items: int = 3) -> DataFrame:
    """Frequent sequences of daily event-type sets per user (PrefixSpan)."""
    sets = event_day_sets(spark, folder).where(F.size("types") > 0)
    seqs = sets.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("day", "types"))).alias("s")).select(
        F.col("s.types").alias("sequence"))
    ps = PrefixSpan(minSupport=support, maxPatternLength=max_items, sequenceCol="sequence")
    out = ps.findFrequentSequentialPatterns(seqs)
    return out.select(F.transform("sequence", lambda x: F.array_sort(x)).alias("pattern"),
                      F.col("freq").cast("bigint"))


def survival_regression(spark: SparkSession, folder: str) -> DataFrame:
    """AFT survival model of hours from a user's first event to first purchase (censored if none).

    The predictors are known when the time starts: the hour of the day (as a point on the
    circle) and whether it is a weekend.
    """
    ev = read_table(spark, folder, "events").select("user_id", F.col("ts").cast("timestamp").alias("ts"), "event_type").where(
        F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    per = ev.groupBy("user_id").agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"),
        F.min(F.when(F.col("event_type") == "purchase", F.col("ts"))).alias("purchase"))
    hours = (F.unix_micros(F.coalesce("purchase", "last")) - F.unix_micros("first")) / 3.6e9
    angle = (F.hour("first") + F.minute("first") / 60) * (math.pi / 12)
    data = per.select("user_id", (hours + 1.0).alias("label"), F.col("purchase").isNotNull().cast("double").alias("censor"),
                      F.sin(angle).alias("hour_sin"), F.cos(angle).alias("hour_cos"),
                      F.dayofweek("first").isin(1, 7).cast("double").alias("weekend"))
    data = VectorAssembler(inputCols=["hour_sin", "hour_cos", "weekend"], outputCol="features").transform(data)
    model = AFTSurvivalRegression(censorCol="censor", maxIter=100).fit(data)
    return model.transform(data).select("user_id", "label", "censor", F.col("prediction").alias("predicted_hours"))


def operator_index(spark: SparkSession, folder: str) -> DataFrame:
    """Operators indexed by row count (ties by name) and one-hot encoded with the last index dropped."""
    subs = read_table(spark, folder, "subscribers").select("operator_id").where(F.col("operator_id").isNotNull())
    counts = subs.groupBy("operator_id").agg(F.count("*").alias("rows"))
    idx = StringIndexer(inputCol="operator_id", outputCol="ix", stringOrderType="frequencyDesc").fit(subs)
    enc = OneHotEncoder(inputCols=["ix"], outputCols=["oh"], dropLast=True).fit(idx.transform(counts))
    out = enc.transform(idx.transform(counts))
    return out.select("operator_id", "rows", F.col("ix").cast("int").alias("index"),
                      vector_to_array("oh").alias("onehot"))


OPERATOR_INDEX_SQL = """
WITH c AS (SELECT operator_id, COUNT(*) AS rows FROM subscribers WHERE operator_id IS NOT NULL GROUP BY operator_id),
     i AS (SELECT operator_id, rows, CAST(ROW_NUMBER() OVER (ORDER BY rows DESC, operator_id) - 1 AS INTEGER) AS ix,
                  COUNT(*) OVER () AS k FROM c)
SELECT operator_id, rows, ix AS index,
       list_transform(range(k - 1), lambda j: CAST(CASE WHEN j = ix THEN 1 ELSE 0 END AS DOUBLE)) AS onehot FROM i
"""


def embedding_one_vs_rest(spark: SparkSession, folder: str, penalty: float = 0.005) -> DataFrame:
    """One two-class logistic model per label, minimising mean log-loss + penalty * |w|^2; the surest one names the class."""
    e = read_table(spark, folder, "embeddings").where(F.col("embedding").isNotNull()).select(
        "vec_id", "label", array_to_vector(F.col("embedding").cast("array<double>")).alias("features"))
    classes = [r["label"] for r in e.select("label").dropna().distinct().orderBy("label").collect()]
    if not classes:
        return e.select("vec_id", "label", F.lit(None).cast("int").alias("prediction"), F.lit(None).cast("double").alias("probability"))
    names = F.array(*[F.lit(c) for c in classes])
    training = e.dropna(subset=["label"]).withColumn("y", (F.array_position(names, F.col("label")) - 1).cast("double"))
    one = LogisticRegression(regParam=2 * penalty, elasticNetParam=0.0, standardization=False, maxIter=500, tol=1e-9)
    model = OneVsRest(classifier=one, labelCol="y", parallelism=4).fit(training)
    return model.transform(e).select(
        "vec_id", "label", names[F.col("prediction").cast("int")].alias("prediction"),
        (1 / (1 + F.exp(-F.array_max(vector_to_array("rawPrediction"))))).alias("probability"))


DRIVERS = ["orders", "urgent", "finished", "weekend"]
PENALTIES = {"ridge": 0.0, "lasso": 1.0, "elastic_net": 0.8}


def penalised_coefficients(df: DataFrame, target: str, predictors: list[str], strength: float, absolute_share: float) -> list[float]:
    """Coefficients of standardised columns that minimise squared error / 2n + ``strength`` * (mix of absolute and squared size).

    Columns without spread get 0.  The fit needs one pass, which adds up the columns' products.
    """
    names = [target, *predictors]
    moments = df.agg(F.count("*").alias("n"), *[f(c).alias(f"{kind}_{c}") for c in names
                                                for kind, f in (("mean", F.avg), ("sd", F.stddev_samp))]).first()
    if not moments[f"sd_{target}"]:
        return [0.0] * len(predictors)
    # The estimator scales penalties by the target's population deviation, so squared and absolute ones are weighted apart.
    spread = math.sqrt((moments["n"] - 1) / moments["n"])
    absolute, squared = strength * absolute_share, strength * (1 - absolute_share) * spread
    scaled = df.select(*[((F.col(c) - moments[f"mean_{c}"]) / (moments[f"sd_{c}"] or 1.0)).alias(c) for c in names])
    rows = VectorAssembler(inputCols=predictors, outputCol="features").transform(scaled)
    model = LinearRegression(labelCol=target, solver="normal", regParam=absolute + squared, standardization=False,
                             elasticNetParam=absolute / ((absolute + squared) or 1.0), maxIter=1000, tol=1e-12).fit(rows)
    return [0.0 if abs(c) < 1e-6 else float(c) for c in model.coefficients]


def sales_drivers(spark: SparkSession, folder: str, strength: float = 0.3) -> DataFrame:
    """Ridge, lasso and elastic-net regression of daily revenue on what may drive it, in standardised units."""
    o = read_table(spark, folder, "orders").where(F.col("o_orderdate").isNotNull())
    day = F.to_date("o_orderdate").alias("day")
    days = cut_lineage(o.groupBy(day).agg(
        F.sum(F.coalesce("o_totalprice", F.lit(0.0))).alias("revenue"), F.count("*").alias("orders"),
        F.count_if(F.col("o_orderpriority") == "1-URGENT").alias("urgent"), F.count_if(F.col("o_orderstatus") == "F").alias("finished"))
        .withColumn("weekend", F.dayofweek("day").isin(1, 7).cast("int")))
    rows = [(penalty, name, c) for penalty, share in PENALTIES.items()
            for name, c in zip(DRIVERS, penalised_coefficients(days, "revenue", DRIVERS, strength, share))]
    return spark.createDataFrame(rows, "penalty string, predictor string, coefficient double")


def service_offers(spark: SparkSession, folder: str, k: int = 10, test_share: float = 0.2) -> DataFrame:
    """How much each SIM would use a service, from factors of explicit ratings; and the ``k`` likeliest new users of every service.

    A rating is log(1 + charges).  Rows with a rating are held-out tests, rows with a place are offers.  SIMs are numbered, because the factors' keys are
    32-bit integers.  Candidates are each SIM's unused services, so there are at most as many as SIMs times services; a SIM's services must fit in one row.
    """
    used = read_table(spark, folder, "charges").select("imsi", "item", "charge_id").dropna(subset=["imsi", "item"]).distinct()
    ratings = used.groupBy("imsi", "item").agg(F.log1p(F.count("*")).alias("rating"))
    numbered = ratings
    for name in ("imsi", "item"):
        numbered = numbered.join(consecutive_index(ratings.select(name).distinct(), [name], f"{name}_no"), name)
    numbered = cut_lineage(numbered.withColumn("test", hash_unit("imsi", "item", seed="offers") < test_share))
    training = numbered.where(~F.col("test"))
    mean = training.agg(F.avg("rating")).first()[0]
    if mean is None:
        return ratings.select("item", "imsi", "rating", F.col("rating").alias("predicted"), F.lit(None).cast("int").alias("place")).limit(0)
    als = ALS(userCol="imsi_no", itemCol="item_no", ratingCol="centred", rank=4, maxIter=15, regParam=0.05, seed=5, coldStartStrategy="drop")
    model = als.fit(training.withColumn("centred", F.col("rating") - mean))
    guessed = lambda rows: model.transform(rows).withColumn("predicted", F.col("prediction").cast("double") + mean)
    tests = cut_lineage(guessed(numbered.where("test")))
    error = tests.agg(F.sqrt(F.avg((F.col("predicted") - F.col("rating")) ** 2)), F.stddev_pop("rating")).first()
    store_figures(spark, "service-offers", {"test rmse": error[0] or 0.0, "rmse of the mean": error[1] or 0.0})
    services = training.groupBy("item", "item_no").agg(F.count("*").alias("users"))
    taken = numbered.groupBy("imsi", "imsi_no").agg(F.collect_set("item").alias("taken"), F.bool_or(~F.col("test")).alias("known")).where("known")
    catalogue = services.agg(F.collect_list(F.struct("item", "item_no")).alias("catalogue"))
    unused = taken.crossJoin(F.broadcast(catalogue)).select("imsi", "imsi_no", F.explode(F.filter(
        "catalogue", lambda s: ~F.array_contains(F.col("taken"), s["item"]))).alias("service")).select("imsi", "imsi_no", "service.*")
    offers = top_k_per_key(guessed(unused), "item", [F.desc("predicted"), F.asc("imsi")], k, F.pmod(F.hash("imsi"), F.lit(32)), "place")
    return tests.select("item", "imsi", "rating", "predicted", F.lit(None).cast("int").alias("place")).unionByName(
        offers.select("item", "imsi", F.lit(None).cast("double").alias("rating"), "predicted", F.col("place").cast("int")))


def event_label_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Precision, recall and F1 per event type if a user's types of a day are taken from the day before."""
    types = read_table(spark, folder, "events").select("user_id", F.to_date("ts").alias("day"), "event_type").dropna().distinct()
    days = types.select("user_id", "day").distinct()
    guess = types.withColumn("day", F.date_add("day", 1)).join(days, ["user_id", "day"], "left_semi")
    both = types.withColumn("true", F.lit(1)).unionByName(guess.withColumn("guessed", F.lit(1)), allowMissingColumns=True)
    scored = both.groupBy("user_id", "day", "event_type").agg(F.count("true").alias("true"), F.count("guessed").alias("guessed"))
    counts = scored.groupBy("event_type").agg(F.sum("true").alias("support"), F.sum("guessed").alias("predicted"),
                                              F.sum(F.col("true") * F.col("guessed")).alias("hits"))
    share = lambda part, whole: F.when(whole == 0, 0.0).otherwise(part / whole)
    return counts.select(
        "event_type", "support", "predicted", "hits", share(F.col("hits"), F.col("predicted")).alias("precision"),
        share(F.col("hits"), F.col("support")).alias("recall"), share(2 * F.col("hits"), F.col("support") + F.col("predicted")).alias("f1"))


EVENT_LABEL_SCORES_SQL = """
WITH t AS (SELECT DISTINCT user_id, CAST(ts AS DATE) AS day, event_type FROM events
           WHERE user_id IS NOT NULL AND ts IS NOT NULL AND event_type IS NOT NULL),
     g AS (SELECT user_id, day + 1 AS day, event_type FROM t WHERE (user_id, day + 1) IN (SELECT (user_id, day) FROM t)),
     c AS (SELECT COALESCE(t.event_type, g.event_type) AS event_type, COUNT(t.day) AS support, COUNT(g.day) AS predicted,
                  COUNT(*) FILTER (WHERE t.day IS NOT NULL AND g.day IS NOT NULL) AS hits
           FROM t FULL JOIN g ON t.user_id = g.user_id AND t.day = g.day AND t.event_type = g.event_type GROUP BY 1)
SELECT *, CASE WHEN predicted = 0 THEN 0 ELSE hits / predicted END AS precision, CASE WHEN support = 0 THEN 0 ELSE hits / support END AS recall,
       2 * hits / (support + predicted) AS f1 FROM c
"""
