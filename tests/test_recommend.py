"""Recommendations for groups of shoppers made up for these tests, and their rules on the stored log."""

import random

import pytest
from pyspark.sql import functions as F

from shoplens.operators import recommend
from shoplens.plans.context import job_context
from shoplens.schemas import PRODUCT_SCHEMA


def check_rules(result, events, products):
    """Ranks have no gaps, scores never rise, and nothing bought or out of stock appears; returns rows per user."""
    bought, interested, rows = {}, set(), {}
    for r in events.select("user_id", "product_id", "event_type").where("user_id is not null and product_id is not null").collect():
        if r.event_type in recommend.WEIGHTS:
            interested.add(r.user_id)
        if r.event_type == "purchase":
            bought.setdefault(r.user_id, set()).add(r.product_id)
    offered = {r.product_id for r in products.where("in_stock and product_id is not null").collect()}
    for r in sorted(result.collect(), key=lambda r: (r.user_id, r["rank"])):
        rows.setdefault(r.user_id, []).append(r)
    for user in interested:
        found, left = rows.get(user, []), offered - bought.get(user, set())
        assert [r["rank"] for r in found] == list(range(1, min(10, len(left)) + 1))
        assert len({r.product_id for r in found} & left) == len(found)
        assert all(a.score >= b.score for a, b in zip(found, found[1:]))
    assert set(rows) <= interested
    return rows


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_rules_on_the_stored_log(spark, request, folder):
    ctx = job_context(spark, request.getfixturevalue(folder), "recommend")
    result = recommend.product_recommendations(ctx.events, ctx.products, ctx.warehouse.stage)
    check_rules(result, ctx.events, ctx.products)


@pytest.mark.parametrize(("groups", "block"), [(4, 50_000), (24, 100)])
def test_groups_get_their_own_products(spark, sf0001, monkeypatch, groups, block):
    monkeypatch.setattr(recommend, "BLOCK_PRODUCTS", block)
    rng, rows = random.Random(3), []
    for user in range(groups * 20):
        for _ in range(rng.randrange(6, 25)):
            product = rng.randrange(30) * groups + user % groups
            rows.append((f"u{user}", f"p{product}", rng.choices(list(recommend.WEIGHTS), [8, 3, 1])[0]))
    events = spark.createDataFrame(rows, "user_id string, product_id string, event_type string")
    products = spark.createDataFrame([(f"p{i}", "n", "c", 1.0, 1.0, 1, True) for i in range(groups * 31)], PRODUCT_SCHEMA)
    ctx = job_context(spark, sf0001, "recommend")
    found = check_rules(recommend.product_recommendations(events, products, ctx.warehouse.stage), events, products)
    own = [int(r.product_id[1:]) % groups == int(user[1:]) % groups for user, rows in found.items() for r in rows]
    assert sum(own) >= 0.8 * len(own), sum(own) / len(own)
    assert recommend.product_recommendations(events.where(F.lit(False)), products, ctx.warehouse.stage).count() == 0
