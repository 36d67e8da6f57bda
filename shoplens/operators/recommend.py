"""Recommend products to shoppers from what all of them viewed, carted and bought.

Matrix factorization of the implicit feedback gives every shopper and product a
short vector; their product says how likely the shopper wants it.  Products on offer
go to all tasks in blocks of bounded size.  A task scores some shoppers against one
block at a time and keeps each one's best, so pairs are never written out.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shoplens.schemas import ADD_TO_CART, PRODUCT_VIEW, PURCHASE

# Python workers need not have the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# How strongly each sign of interest counts.
WEIGHTS = {PRODUCT_VIEW: 1.0, ADD_TO_CART: 3.0, PURCHASE: 5.0}
FACTORS = 32
# Products sent to all tasks together, and shoppers scored at once.
BLOCK_PRODUCTS = 50_000
SHOPPERS = 256
# Score of a product that nobody has shown interest in: below all others.
UNSEEN = -1.0


def numbered(ids: DataFrame, stage: Callable[[DataFrame, str], DataFrame], name: str) -> DataFrame:
    """Distinct rows with a dense ``number`` from 0; only the partitions' sizes pass through the driver."""
    placed = stage(ids.distinct().withColumn("_place", F.monotonically_increasing_id()), name)
    partition = F.shiftright("_place", 33)
    sizes = sorted(placed.groupBy(partition.alias("p")).count().collect())
    starts = np.cumsum([0, *(n for _, n in sizes)]).tolist()
    offsets = ids.sparkSession.createDataFrame([(p, s) for (p, _), s in zip(sizes, starts)], "_partition long, _start long")
    within = F.col("_place").bitwiseAND((1 << 33) - 1)
    return (
        placed.join(F.broadcast(offsets), partition == F.col("_partition"))
        .withColumn("number", (F.col("_start") + within).cast("int"))
        .drop("_place", "_partition", "_start")
    )


def _best_of_block(shoppers: DataFrame, products: pa.Table, top: int) -> DataFrame:
    """Each shopper's best products of a block that they have not bought, as ``user, product, score``."""
    numbers = products["number"].to_numpy()
    order = np.argsort(numbers)
    seen = [f is not None for f in products["features"].to_pylist()]
    vectors = np.array([f or [0.0] * FACTORS for f in products["features"].to_pylist()], np.float32)[order]
    shipped = shoppers.sparkSession.sparkContext.broadcast((numbers[order], vectors, ~np.array(seen)[order]))

    def best(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, vectors, unseen = shipped.value
        kept = min(top, len(numbers))
        for batch in batches:
            for first in range(0, len(batch), SHOPPERS):
                part = batch.slice(first, SHOPPERS)
                scores = np.array(part.column("features").to_pylist(), np.float32) @ vectors.T
                scores[:, unseen] = UNSEEN
                for i, bought in enumerate(part.column("bought").to_pylist()):
                    at = np.minimum(np.searchsorted(numbers, bought or []), len(numbers) - 1)
                    scores[i, at[numbers[at] == (bought or [])]] = -np.inf
                places = np.argpartition(-scores, kept - 1, axis=1)[:, :kept]
                found = np.take_along_axis(scores, places, 1)
                user, place = np.nonzero(found > -np.inf)
                columns = part.column("user").to_numpy()[user], numbers[places[user, place]], found[user, place]
                yield pa.record_batch([pa.array(c) for c in columns], names=["user", "product", "score"])

    return shoppers.mapInArrow(best, "user int, product int, score float")


def product_recommendations(
    events: DataFrame, products: DataFrame, stage: Callable[[DataFrame, str], DataFrame], top: int = 10
) -> DataFrame:
    """The ``top`` products on offer that each shopper is likeliest to want and has not bought.

    A shopper is a user with a view, cart addition or purchase; a product is on offer
    when a catalog row of its id is in stock.  Returns ``user_id, rank, product_id,
    score``, with fewer rows for a user only when fewer products remain.  ``stage``
    stores an intermediate table under a name.
    """
    weight = reduce(lambda w, k: w.when(F.col("event_type") == k, WEIGHTS[k]), WEIGHTS, F)
    interest = stage(
        events.where(F.col("event_type").isin(list(WEIGHTS)) & F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("user_id", "product_id")
        # Repeated views say less and less.
        .agg(F.log1p(F.sum(weight)).alias("interest"), F.max(F.col("event_type") == PURCHASE).alias("bought")),
        "interest",
    )
    on_offer = products.where("in_stock and product_id is not null").select("product_id").distinct()
    users = numbered(interest.select("user_id"), stage, "shoppers")
    items = numbered(interest.select("product_id").unionByName(on_offer), stage, "interesting-products")
    pairs = stage(
        interest.join(users.withColumnRenamed("number", "user"), "user_id")
        .join(items.withColumnRenamed("number", "product"), "product_id")
        .select("user", "product", "interest", "bought"),
        "shopper-interest",
    )
    empty = users.selectExpr("user_id", "0L as rank", "user_id as product_id", "0D as score").limit(0)
    offered = stage(items.join(on_offer, "product_id", "left_semi"), "offered-products")
    n_offered = offered.count()
    if not n_offered or pairs.isEmpty():
        return empty

    model = ALS(
        rank=FACTORS, maxIter=8, regParam=0.05, alpha=10.0, implicitPrefs=True, seed=1,
        userCol="user", itemCol="product", ratingCol="interest",
    ).fit(pairs)
    bought = pairs.where("bought").groupBy("user").agg(F.collect_set("product").alias("bought"))
    shoppers = stage(model.userFactors.withColumnRenamed("id", "user").join(bought, "user", "left"), "shopper-vectors")
    vectors = stage(offered.join(model.itemFactors.withColumnRenamed("id", "number"), "number", "left"), "product-vectors")
    blocks, found = -(-n_offered // BLOCK_PRODUCTS), []
    for block in range(blocks):
        part = vectors.where(F.pmod(F.xxhash64("number"), F.lit(blocks)) == block).select("number", "features").toArrow()
        if part.num_rows:
            found.append(_best_of_block(shoppers.select("user", "features", "bought"), part, top))
    order = Window.partitionBy("user").orderBy(F.desc("score"), "product")
    best = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return (
        best.join(users.withColumnRenamed("number", "user"), "user")
        .join(offered.withColumnRenamed("number", "product"), "product")
        .select("user_id", "rank", "product_id", F.col("score").cast("double"))
    )
