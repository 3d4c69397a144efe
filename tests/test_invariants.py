"""Relations that must hold between jobs, on the stored tables."""

import pytest
from pyspark.sql import functions as F

from quarry.plans import searchlog


@pytest.fixture(params=["sf0.01", "odd"])
def base_dir(request, data_root):
    return f"{data_root}/{request.param}"


def test_user_buckets_cover_every_user(spark, base_dir):
    b = searchlog.user_frequency_buckets(spark, base_dir).first()
    users = searchlog.distinct_user_count(spark, base_dir).first().n
    has_null = spark.read.parquet(f"{base_dir}/query_log.parquet").filter(F.col("uid").isNull()).limit(1).count()
    assert b.n1 + b.n2 + b.n3 + b.n_more == users + has_null
    heavy = searchlog.heavy_user_count(spark, base_dir).first()
    assert b.n3 + b.n_more == heavy.n_sum_if


def test_report_agrees_with_single_figures(spark, base_dir):
    r = searchlog.search_log_report(spark, base_dir).first()
    clean = searchlog.drop_blank_keys(spark, base_dir)
    assert r.total_rows == clean.count()
    assert r.users_1 + r.users_2 + r.users_3 + r.users_more == r.distinct_users
    assert r.heavy_users == r.users_3 + r.users_more


def test_shares_sum_to_one(spark, base_dir):
    total = searchlog.clicks_by_rank(spark, base_dir).agg(F.sum("share")).first()[0]
    assert abs(total - 1.0) < 1e-9
