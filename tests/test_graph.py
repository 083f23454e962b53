"""Connected components on small graphs built here."""

import random

from profitlake.operators.graph import connected_components


def components_of(spark, links):
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(rows) == len({r.node for r in rows})
    return {r.node: r.component for r in rows}


def test_long_chain_is_one_component(spark):
    chain = list(range(300))
    random.Random(3).shuffle(chain)
    got = components_of(spark, list(zip(chain, chain[1:])))
    assert got == dict.fromkeys(range(300), 0)


def test_random_graph_matches_search(spark):
    rng = random.Random(5)
    links = [(rng.randrange(120), rng.randrange(120)) for _ in range(70)] + [(7, 7), (None, 3)]
    near = {}
    for a, b in links:
        if a is not None and a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    want = {}
    for node in near:
        seen, todo = {node}, [node]
        while todo:
            todo += [x for x in near[todo.pop()] if x not in seen and not seen.add(x)]
        want[node] = min(seen)
    assert components_of(spark, links) == want


def test_no_links(spark):
    assert components_of(spark, [(4, 4)]) == {}
    assert components_of(spark, []) == {}
