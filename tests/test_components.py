from pyspark.sql import functions as F

from shopflow.operators.graph import connected_components


def test_long_chain_is_one_component_and_loose_nodes_stay_alone(spark):
    # Node i is linked to the node 5 places on (mod 301), so neighbours in the chain have far ids.
    edges = spark.range(300).select(
        (F.col("id") * 5 % 301).alias("src"), ((F.col("id") + 1) * 5 % 301).alias("dst")
    )
    nodes = spark.range(305).select(F.col("id").alias("node"), F.col("id").alias("label"))
    got = {r["node"]: r["label"] for r in connected_components(edges, nodes).collect()}
    assert got == {i: 0 if i < 301 else i for i in range(305)}


def test_components_match_union_by_hand(spark):
    rows = [(5, 2), (2, 9), (7, 8), (8, 7), (4, 4)]
    edges = spark.createDataFrame(rows, "src bigint, dst bigint")
    labels = spark.createDataFrame([(i, 100 - i) for i in (2, 4, 5, 7, 8, 9)], "node bigint, label bigint")
    got = {r["node"]: r["label"] for r in connected_components(edges, labels).collect()}
    assert got == {2: 91, 5: 91, 9: 91, 7: 92, 8: 92, 4: 96}
