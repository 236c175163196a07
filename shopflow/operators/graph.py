"""Co-purchase and identity graphs: item pairs bought together, connected components and a
damped random-walk ranking of items, and shopper accounts linked by shared contact data.

Item pairs are counted from baskets (the distinct items of an order).  Only items in at least
``min_orders`` baskets can form a pair seen that often, so baskets are first cut to those
items; a basket then yields at most (frequent items)^2 / 2 pairs, bounded by the catalogue.

Iterative jobs (components, ranking) run one DataFrame step per round and checkpoint every
round to the cluster's checkpoint folder, so lineage stays short and a lost executor recomputes
at most one round.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions.text import digits_only, normalise_email
from shopflow.operators.ranking import positions
from shopflow.operators.sampling import attach_one_row
from shopflow.session import checkpoint_dir
from shopflow.sources.tables import ShopTables, table_job


def baskets(order_item: DataFrame) -> DataFrame:
    """Distinct (placed_order_id, item_id) pairs."""
    return order_item.select("placed_order_id", "item_id").where(
        F.col("item_id").isNotNull()
    ).distinct()


def item_pairs(order_item: DataFrame, min_orders: int = 1) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Unordered item pairs a < b with the number of baskets holding both, kept when at least
    ``min_orders``; also returns per-item basket counts and the number of baskets."""
    b = baskets(order_item)
    support = b.groupBy("item_id").agg(F.count(F.lit(1)).alias("baskets"))
    frequent = support.where(F.col("baskets") >= min_orders).select("item_id")
    fb = b.join(frequent, "item_id", "left_semi")
    left = fb.select("placed_order_id", F.col("item_id").alias("item_a"))
    right = fb.select("placed_order_id", F.col("item_id").alias("item_b"))
    pairs = left.join(right, "placed_order_id").where(F.col("item_a") < F.col("item_b"))
    together = pairs.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("together")).where(
        F.col("together") >= min_orders
    )
    n = b.select("placed_order_id").distinct().agg(F.count(F.lit(1)).alias("_n"))
    return together, support, n


def item_pair_cooccurrence(t: ShopTables, min_orders: int = 20) -> DataFrame:
    """Pairs bought together in at least ``min_orders`` baskets with support, confidence of b
    given a, and lift."""
    together, support, n = item_pairs(t["order_item"], min_orders)
    sa = support.select(F.col("item_id").alias("item_a"), F.col("baskets").alias("_sa"))
    sb = support.select(F.col("item_id").alias("item_b"), F.col("baskets").alias("_sb"))
    j = attach_one_row(together.join(sa, "item_a").join(sb, "item_b"), n)
    tog = F.col("together").cast("double")
    return j.select(
        "item_a",
        "item_b",
        "together",
        (tog / F.col("_n").cast("double")).alias("support"),
        (tog / F.col("_sa").cast("double")).alias("confidence_ab"),
        (tog * F.col("_n").cast("double") / (F.col("_sa").cast("double") * F.col("_sb").cast("double"))).alias("lift"),
    )


def star_components(edges: DataFrame) -> DataFrame:
    """Least node reachable from every node of the undirected links (src, dst).

    Alternates two steps until the links stop changing: every node first hooks its larger
    neighbours to the least node around it, then its smaller ones.  The number of rounds grows
    with the logarithm of the longest chain, and a node with very many links costs a partial
    minimum and a join that adaptive execution can split, never a group in one task.  Returns
    (node, component) for every node of a link between two different nodes."""
    checkpoint_dir(edges.sparkSession)
    links = edges.select("src", "dst").where(F.col("src") != F.col("dst"))

    def hook(links: DataFrame, larger: bool) -> DataFrame:
        if larger:
            around = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        else:
            around = links.select(
                F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")
            )
        least = around.groupBy("src").agg(F.min("dst").alias("_m")).select(
            "src", F.least("src", "_m").alias("_m")
        )
        hooked = around.join(least, "src")
        if larger:
            hooked = hooked.where(F.col("dst") > F.col("src")).select(F.col("dst").alias("src"), F.col("_m").alias("dst"))
        else:
            hooked = hooked.select(F.col("dst").alias("src"), F.col("_m").alias("dst")).unionByName(
                least.select("src", F.col("_m").alias("dst"))
            )
        return hooked.where(F.col("src") != F.col("dst")).distinct()

    before = None
    while True:
        links = hook(hook(links, larger=True), larger=False).checkpoint(eager=True)
        now = links.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))
        ).first()
        if now == before:
            break
        before = now
    return links.select(F.col("src").alias("node"), F.col("dst").alias("component")).unionByName(
        links.select(F.col("dst").alias("node"), F.col("dst").alias("component")).distinct()
    )


def connected_components(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Least label reachable from every node.

    ``edges`` holds undirected links (src, dst) and ``labels`` (node, label) the starting label
    of every node."""
    reached = labels.select("node", "label").join(star_components(edges), "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    least = reached.groupBy("component").agg(F.min("label").alias("label"))
    return reached.drop("label").join(least, "component").select("node", "label")


def item_copurchase_components(t: ShopTables, min_orders: int = 5) -> DataFrame:
    """Items linked by at least ``min_orders`` shared baskets, grouped into connected
    components: component is the least item id reachable, size the items in it."""
    together, _, _ = item_pairs(t["order_item"], min_orders)
    edges = together.select(F.col("item_a").alias("src"), F.col("item_b").alias("dst"))
    nodes = edges.select(F.col("src").alias("node")).unionByName(
        edges.select(F.col("dst").alias("node"))
    ).distinct()
    comp = connected_components(edges, nodes.withColumn("label", F.col("node")))
    sizes = comp.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "label").select(
        F.col("node").alias("item_id"), F.col("label").alias("component"), "size"
    )


def item_copurchase_rank(
    t: ShopTables,
    damping: float = 0.85,
    tolerance: float = 1e-9,
    check_every: int = 5,
) -> DataFrame:
    """Stationary scores of the damped random walk on the co-purchase graph (edge weight =
    baskets with both items): with chance ``damping`` it follows an edge in proportion to its
    weight, otherwise (and always from a node without edges) it jumps to a uniform node.

    Power iteration: every round is one checkpointed step; every ``check_every`` rounds the
    total change of the last step is measured, and the walk stops below ``tolerance``.  A step
    shrinks the change by ``damping`` at least, so a damping below 1 always ends."""
    spark = t.spark
    checkpoint_dir(spark)
    together, _, _ = item_pairs(t["order_item"], 1)
    nodes = t.distinct("order_item", "item_id").where(F.col("item_id").isNotNull()).select(
        F.col("item_id").alias("node")
    ).distinct().checkpoint(eager=True)
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "item_id bigint, score double, rank bigint")
    w = together.select(F.col("item_a").alias("src"), F.col("item_b").alias("dst"), "together")
    directed = w.unionByName(
        w.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "together")
    )
    out_w = directed.groupBy("src").agg(F.sum("together").alias("_out"))
    moves = directed.join(out_w, "src").select(
        "src", "dst", (F.col("together") / F.col("_out")).alias("p")
    ).checkpoint(eager=True)
    dangling_nodes = nodes.join(
        out_w.select(F.col("src").alias("node")), "node", "left_anti"
    ).checkpoint(eager=True)
    score = nodes.withColumn("score", F.lit(1.0 / n)).checkpoint(eager=True)
    for round_no in count(1):
        dangling = score.join(dangling_nodes, "node", "left_semi").agg(
            F.coalesce(F.sum("score"), F.lit(0.0)).alias("_dangling")
        )
        flow = moves.join(score.withColumnRenamed("node", "src"), "src").groupBy(
            F.col("dst").alias("node")
        ).agg(F.sum(F.col("score") * F.col("p")).alias("_in"))
        nxt = attach_one_row(nodes.join(flow, "node", "left"), dangling).select(
            "node",
            (
                F.lit((1.0 - damping) / n)
                + F.lit(damping) * (F.coalesce("_in", F.lit(0.0)) + F.col("_dangling") / F.lit(n))
            ).alias("score"),
        ).checkpoint(eager=True)
        done = False
        if round_no % check_every == 0:
            delta = nxt.join(score.withColumnRenamed("score", "_old"), "node").agg(
                F.sum(F.abs(F.col("score") - F.col("_old"))).alias("d")
            ).first()["d"]
            done = delta is not None and delta < tolerance
        score = nxt
        if done:
            break
    total = score.agg(F.sum("score").alias("_sum"))
    score = attach_one_row(score, total).select("node", (F.col("score") / F.col("_sum")).alias("score"))
    ranked = positions(score, [F.desc("score"), F.asc("node")], name="rank")
    return ranked.select(F.col("node").alias("item_id"), "score", "rank")


_UNLINKED = (1 << 62)


def shopper_identity_components(t: ShopTables) -> DataFrame:
    """Shopper accounts of one person, linked through equal e-mails (trimmed, lower case) or
    equal phone digit strings, transitively.  Each shopper is linked to a node per contact
    value (a star, never all pairs of a group); components then give person_id, the least
    shopper id, and size, the number of shoppers."""
    s = t["shopper"].select("id", "contact_email", "contact_phone")
    email = normalise_email(F.col("contact_email"))
    phone = digits_only(F.col("contact_phone"))
    links = s.select(
        F.concat(F.lit("s:"), F.col("id").cast("string")).alias("src"),
        F.concat(F.lit("e:"), email).alias("dst"),
    ).where(email.isNotNull()).unionByName(
        s.select(
            F.concat(F.lit("s:"), F.col("id").cast("string")).alias("src"),
            F.concat(F.lit("p:"), phone).alias("dst"),
        ).where(phone.isNotNull() & (F.length(phone) > 0))
    )
    shopper_nodes = s.select(
        F.concat(F.lit("s:"), F.col("id").cast("string")).alias("node"), F.col("id").alias("label")
    )
    key_nodes = links.select(F.col("dst").alias("node")).distinct().withColumn(
        "label", F.lit(_UNLINKED).cast("long")
    )
    comp = connected_components(links, shopper_nodes.unionByName(key_nodes))
    people = comp.where(F.col("node").startswith("s:")).select(
        F.substring("node", 3, 40).cast("long").alias("shopper_id"), F.col("label").alias("person_id")
    )
    sizes = people.groupBy("person_id").agg(F.count(F.lit(1)).alias("size"))
    return people.join(sizes, "person_id").where(F.col("size") >= 2).select(
        "shopper_id", "person_id", "size"
    )


_job = table_job


item_pair_cooccurrence_job = _job(item_pair_cooccurrence)
item_copurchase_components_job = _job(item_copurchase_components)
item_copurchase_rank_job = _job(item_copurchase_rank)
shopper_identity_components_job = _job(shopper_identity_components)


# The same answers stated in SQL (DuckDB dialect) over the business tables registered as views
# under their names; tests compare each job with its statement.

ITEM_PAIR_COOCCURRENCE_SQL = """
WITH b AS (SELECT DISTINCT placed_order_id, item_id FROM order_item WHERE item_id IS NOT NULL),
n AS (SELECT COUNT(DISTINCT placed_order_id) AS n FROM b),
s AS (SELECT item_id, COUNT(*) AS baskets FROM b GROUP BY item_id),
p AS (
    SELECT x.item_id AS item_a, y.item_id AS item_b, COUNT(*) AS together
    FROM b x JOIN b y ON x.placed_order_id = y.placed_order_id AND x.item_id < y.item_id
    GROUP BY 1, 2 HAVING COUNT(*) >= 20)
SELECT p.item_a, p.item_b, p.together,
       CAST(p.together AS DOUBLE) / CAST(n.n AS DOUBLE) AS support,
       CAST(p.together AS DOUBLE) / CAST(sa.baskets AS DOUBLE) AS confidence_ab,
       CAST(p.together AS DOUBLE) * CAST(n.n AS DOUBLE)
           / (CAST(sa.baskets AS DOUBLE) * CAST(sb.baskets AS DOUBLE)) AS lift
FROM p JOIN s sa ON sa.item_id = p.item_a JOIN s sb ON sb.item_id = p.item_b, n
"""

ITEM_COPURCHASE_COMPONENTS_SQL = """
WITH RECURSIVE b AS (
    SELECT DISTINCT placed_order_id, item_id FROM order_item WHERE item_id IS NOT NULL),
links AS (
    SELECT x.item_id AS a, y.item_id AS c
    FROM b x JOIN b y ON x.placed_order_id = y.placed_order_id AND x.item_id < y.item_id
    GROUP BY 1, 2 HAVING COUNT(*) >= 5),
e AS (SELECT a AS src, c AS dst FROM links UNION SELECT c, a FROM links),
reach(node, comp) AS (
    SELECT src, src FROM e
    UNION
    SELECT e.dst, reach.comp FROM reach JOIN e ON e.src = reach.node),
comp AS (SELECT node, MIN(comp) AS component FROM reach GROUP BY node)
SELECT node AS item_id, component, COUNT(*) OVER (PARTITION BY component) AS size FROM comp
"""

SHOPPER_IDENTITY_COMPONENTS_SQL = """
WITH RECURSIVE keys AS (
    SELECT id, 'e:' || lower(regexp_replace(contact_email, '^\\s+|\\s+$', '', 'g')) AS k
    FROM shopper WHERE contact_email IS NOT NULL
    UNION ALL
    SELECT id, 'p:' || regexp_replace(contact_phone, '[^0-9]', '', 'g')
    FROM shopper
    WHERE contact_phone IS NOT NULL AND length(regexp_replace(contact_phone, '[^0-9]', '', 'g')) > 0),
links AS (SELECT DISTINCT a.id AS src, b.id AS dst FROM keys a JOIN keys b ON a.k = b.k),
reach(node, person) AS (
    SELECT id, id FROM shopper
    UNION
    SELECT l.dst, reach.person FROM reach JOIN links l ON l.src = reach.node),
p AS (SELECT node AS shopper_id, MIN(person) AS person_id FROM reach GROUP BY node),
sized AS (SELECT shopper_id, person_id, COUNT(*) OVER (PARTITION BY person_id) AS size FROM p)
SELECT * FROM sized WHERE size >= 2
"""
