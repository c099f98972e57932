"""Connected components of a graph stored as an edge list."""

from pyspark.sql import DataFrame

from doselens.operators.frames import aggregate, scratch_tables, stage


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Given a two-column edge list, map each ``node`` to its ``root``, the smallest id in its component.

    Roots have no row of their own. Each iteration takes a node's smallest neighbour as its parent, points the
    node at its grandparent (pointer jumping) and rewires its other edges to the parents of their endpoints.
    The edge count never grows, and paths shrink geometrically until only star graphs remain. Both joins
    read materialised tables, which lets adaptive query execution split the skewed partition of a hub node.
    """
    edges_df = edges_df.toDF("one", "other")
    with scratch_tables(edges_df.sparkSession) as materialise:
        while True:
            directed_df = edges_df.filter("one != other").selectExpr(
                "greatest(one, other) AS node", "least(one, other) AS lower"
            )
            distinct_df = materialise(directed_df.distinct())
            parents_df = materialise(
                aggregate(
                    distinct_df, ["node"], "min(lower) AS root", "count(*) > 1 AS forks"
                )
            )
            lower_parents_df = parents_df.selectExpr("node AS lower", "root AS above")
            if (
                parents_df.filter("forks").isEmpty()
                and distinct_df.join(lower_parents_df, "lower", "left_semi").isEmpty()
            ):
                return stage(parents_df.drop("forks"))
            edges_df = (
                distinct_df.join(parents_df, "node")
                .join(lower_parents_df, "lower", "left")
                .selectExpr(
                    "if(lower = root, node, root) AS one",
                    "coalesce(above, lower) AS other",
                )
            )
