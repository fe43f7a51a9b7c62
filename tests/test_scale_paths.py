"""The distributed paths for large groups: line positions over many blocks, the late-file
running maximum over many delivery days, and batches of bounded size."""

import datetime as dt
import random
from tablesync.plans.stepwise import in_batches


def test_no_batch_is_too_large_over_a_million_ids(spark):
    ids = spark.range(1_200_000).selectExpr("id * 7919 AS id", "concat('name ', id) AS name")
    batches = in_batches(ids, "id", 2000).groupBy("batch").count()
    sizes = batches.selectExpr("max(count) AS most", "sum(count) AS all", "count(*) AS n").first()
    assert sizes.most <= 2000 and sizes["all"] == 1_200_000 and sizes.n < 700
