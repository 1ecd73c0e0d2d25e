"""Connected components of chains, stars and odd links."""

from __future__ import annotations

import random

from factflow.operators.components import connected_components


def test_long_chains_stars_and_loops(spark):
    rng = random.Random(2)
    chain = rng.sample(range(1000, 3000), 300)
    links = list(zip(chain, chain[1:], strict=False)) + [(5000, i) for i in range(5001, 5100)] + [(7, 7), (8, 9), (9, 8), (8, 9), (None, 4), (4, None)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = dict.fromkeys(chain, min(chain)) | dict.fromkeys(range(5000, 5100), 5000) | {7: 7, 8: 8, 9: 8}
    assert found == want


def test_text_nodes_and_no_links(spark):
    found = connected_components(spark.createDataFrame([("b", "a"), ("c", "b")], "x string, y string")).collect()
    assert {(r.node, r.component) for r in found} == {("a", "a"), ("b", "a"), ("c", "a")}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
