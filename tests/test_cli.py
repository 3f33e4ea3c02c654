"""The batch chains from the command line, in the order a user runs them."""

from __future__ import annotations

from salesmart import cli
from salesmart.plans import refresh
from salesmart.sources.tables import OUTPUT_DIR_SETTING


def test_merging_after_a_refresh_adds_the_batch(spark, sf_small, scratch):
    """A nightly refresh builds the star; merging the same records as a batch adds their facts once, with new keys."""
    out = f"{scratch}/command-line"
    before = spark.conf.get(OUTPUT_DIR_SETTING, None)
    try:
        cli.main(["nightly-refresh", "--tables", sf_small, "--out", out])
        built = refresh.read_star(spark, f"{out}/star")["fact_sales"].count()
        for _ in range(2):
            cli.main(["merge-batch", "--tables", sf_small, "--out", out])
            keys = refresh.read_star(spark, f"{out}/star")["fact_sales"].select("sales_key")
            assert keys.count() == keys.distinct().count() == 2 * built > 0
    finally:
        spark.conf.unset(OUTPUT_DIR_SETTING) if before is None else spark.conf.set(OUTPUT_DIR_SETTING, before)
