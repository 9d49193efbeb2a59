"""Links of close groups are thinned out without parting a group."""

from __future__ import annotations

from itertools import combinations

from ledgerline.plans.components import connected_components, fewer_links
from ledgerline.storage import ensure_checkpoint_dir


def test_a_close_group_keeps_about_one_link_for_each_vertex(spark):
    edges = [*combinations(range(30), 2), (40, 41), (42, 41), (7, 7), (None, 3)]
    links = spark.createDataFrame(edges, "src long, dst long")
    ensure_checkpoint_dir(spark)
    assert fewer_links(links).count() == 29 + 2
    assert {tuple(r) for r in connected_components(links).collect()} == {(v, 0) for v in range(30)} | {(v, 40) for v in (40, 41, 42)}
