from random import Random

from materia.operators import graph
from materia.plans.markets import queries
from materia.sources.tables import create_summary_df
from tests.support.data import assert_rows_equal


def reference_components(edges: list[tuple[str, str]]) -> set[frozenset]:
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
            b, frozenset([b])
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return {component for component in component_by_node.values() if len(component) > 1}


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = Random(5)
    edges = [(f"chain {n:03}", f"chain {n + 1:03}") for n in range(150)]
    edges += [(f"leaf {n}", "hub") for n in range(100)] + [("loop", "loop")]
    edges += [(str(rng.randrange(120)), str(rng.randrange(120))) for _ in range(60)]
    result_df = graph.connected_components(
        create_summary_df(spark, edges * 2, "a string, b string")
    )
    assert_rows_equal(
        result_df,
        [
            (node, min(component))
            for component in reference_components(edges)
            for node in component
        ],
    )


def test_long_chain_of_shared_patents_forms_one_family(spark, sample, tmp_path):
    patent_rows = [
        {"appl_no": f"{n:03}", "patent_no": str(n + k)}
        for n in range(300)
        for k in (0, 1)
    ]
    families_df = queries.patent_families(
        spark, sample.derive(tmp_path, drug_patents=patent_rows).path
    )
    assert_rows_equal(families_df, [(f"{n:03}", "000", 300, 301) for n in range(300)])


def test_assigns_nearest_origin_and_writes_each_node_once(spark):
    origins_df = create_summary_df(
        spark, [("a", 1), ("b", 7), ("b", 9), ("c", 8)], "node string, origin long"
    )
    adjacency_list = [
        ("a", ["a", "x"]),
        ("x", ["y", "b"]),
        ("b", ["y"]),
        ("c", ["y"]),
        ("y", ["z"]),
        ("q", ["a"]),
    ]
    reachable_df = graph.find_nearest_origins(
        origins_df,
        create_summary_df(spark, adjacency_list, "node string, targets array<string>"),
    )
    assert_rows_equal(
        reachable_df,
        [("a", 0, 1), ("b", 0, 7), ("c", 0, 8), ("x", 1, 1), ("y", 1, 7), ("z", 2, 7)],
    )
    assert spark.read.parquet(*reachable_df.inputFiles()).count() == 6
