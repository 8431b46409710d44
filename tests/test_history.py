"""Record versions and survival, derived by hand from made-up rows."""

from datetime import date, datetime
from lotstats.operators.identity import connected_components


def test_long_chains_of_links_settle(spark):
    chain = spark.createDataFrame([(i, k) for i in range(150) for k in (i, i + 1)], "node long, key long")
    assert {r.component for r in connected_components(chain).select("component").distinct().collect()} == {0}
