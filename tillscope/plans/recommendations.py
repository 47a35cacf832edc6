"""Jobs that suggest products to households."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tillscope.operators.recommendations import new_product_recommendations
from tillscope.plans.common import default_out_dir, write_and_read
from tillscope.plans.star import Star


def basket_builder_recommendations(spark: SparkSession, data_dir: str, out_dir: str | None = None, verbose: bool = True) -> DataFrame:
    """Ten products for each active household that it has never bought but may buy next.

    The table is written, and the share of right recommendations in its back-test printed
    unless ``verbose`` is off."""
    out_dir = out_dir or default_out_dir(spark, data_dir, "basket_builder_recommendations")
    star = Star.load(spark, data_dir)
    result = write_and_read(new_product_recommendations(star.fact, star.raw.product), spark, out_dir, "basket_builder_recommendations")
    if verbose:
        right, n = result.agg(F.count_if("bought"), F.count("bought")).first()
        print(f"right recommendations in the back-test: {right} of {n} ({right / max(n, 1):.1%})")
    return result
