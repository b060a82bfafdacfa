"""Connected components of users linked by shared projects."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.components import connected_components
from tallyhouse.operators.frames import union_by_name
from tallyhouse.operators.skew import make_lookup_join
from tallyhouse.session import materialize


def project_memberships(events: DataFrame) -> DataFrame:
    """Return the distinct (user, project) pairs, checkpointed for reuse in later passes."""
    return materialize(
        events.filter("project_id IS NOT NULL")
        .select("user_id", "project_id")
        .distinct()
    )


def collaboration_groups(memberships: DataFrame) -> DataFrame:
    """Return each user's group ID (the smallest user ID in the group) and the group's user and project counts."""
    projects = materialize(
        memberships.groupBy("project_id").agg(
            F.min("user_id").alias("anchor"), F.count("*").alias("members")
        )
    )
    # Linking every member to one anchor user connects a project with only one edge per member.
    join_anchors = make_lookup_join(
        projects.filter("members > 1"), "project_id", "members"
    )
    components = connected_components(
        join_anchors(memberships).selectExpr("user_id AS a", "anchor AS b")
    )

    users = materialize(
        union_by_name(
            [
                memberships.select("user_id"),
                projects.selectExpr("anchor AS user_id", "true AS anchors"),
            ]
        )
        .groupBy("user_id")
        .agg(F.count("anchors").alias("anchored_projects"))
        .join(components.withColumnRenamed("node", "user_id"), "user_id", "left")
        .withColumn("component", F.coalesce("component", "user_id"))
    )
    groups = materialize(
        users.groupBy("component").agg(
            F.min("user_id").alias("group_id"),
            F.count("*").alias("group_users"),
            F.sum("anchored_projects").alias("group_projects"),
        )
    )
    join_groups = make_lookup_join(groups, "component", "group_users")
    return join_groups(users).select(
        "user_id", "group_id", "group_users", "group_projects"
    )
