"""Connected components: right for any shape of graph, with few shuffles."""

import random

from kiln.llm.components import connected_components
from kiln.session import shared_root

PATH = list(range(40))
MIXED = random.Random(7).sample(PATH, len(PATH))
GRAPHS = [
    list(zip(PATH, PATH[1:], strict=False)),
    list(zip(MIXED, MIXED[1:], strict=False)),
    [(n, 90 - n) for n in range(20)] + [(n + 1, 90 - n) for n in range(20)],
    [(-5, n) for n in range(30)],
    [(99, n) for n in range(30)],
    [(1, 2), (2, 1), (1, 2), (3, 3), (4, 5), (5, 5), (2, 4)],
    [(random.Random(n).randrange(90), random.Random(-n - 1).randrange(90)) for n in range(60)],
]
#: Side by side: paths, a zigzag, stars around the smallest and the largest node, repeats and loops, small components.
EDGES = [(1000 * k + a, 1000 * k + b) for k, graph in enumerate(GRAPHS) for a, b in graph]


def plain_components(edges):
    component = {node: node for a, b in edges if a != b for node in (a, b)}
    for a, b in edges:
        if a != b:
            new, old = sorted((component[a], component[b]))
            component = {node: new if at == old else at for node, at in component.items()}
    return component


def test_components_of_many_shapes_with_few_shuffles(spark, monkeypatch):
    """Each shuffle of a small graph over many partitions costs more files than its rows need."""
    shared_root(spark)
    frame = type(spark.range(0))
    shuffles, checkpoint = [], frame.checkpoint

    def counted(self, *args):
        shuffles.append(self._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning"))
        return checkpoint(self, *args)

    monkeypatch.setattr(frame, "checkpoint", counted)
    found = connected_components(spark.createDataFrame(EDGES, "a bigint, b bigint")).collect()
    assert sorted(map(tuple, found)) == sorted(plain_components(EDGES).items())
    assert sum(shuffles) <= 45, shuffles


def test_no_edges_have_no_components(spark):
    shared_root(spark)
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0
