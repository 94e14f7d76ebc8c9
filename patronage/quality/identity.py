"""Identity resolution: grouping person ids that refer to the same individual."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.operators.components import connected_components
from patronage.operators.groups import union_all
from patronage.operators.joins import salted_join
from patronage.schemas import ACCOUNT_ID, PERSON_ID
from patronage.shop import Shop
from patronage.sources.scratch import materialize


def resolve_identity_groups(shop: Shop, account_changes: DataFrame) -> DataFrame:
    """Map each person id to the group of ids linked to it by shared accounts, directly or transitively.

    Each group is identified by its minimum person id and includes counts of its ids, accounts and orders.
    """
    id_pairs = union_all(
        table.select(ACCOUNT_ID, PERSON_ID)
        for table in (shop.customers, account_changes)
    )
    ownerships = materialize(id_pairs.dropna(subset=PERSON_ID).distinct())

    # Linking each owner to the account's minimum person id connects all its owners with just one edge each.
    accounts = materialize(
        ownerships.groupBy(ACCOUNT_ID).agg(F.min(PERSON_ID).alias(PERSON_ID))
    )
    edges = ownerships.join(
        accounts.withColumnRenamed(PERSON_ID, "smallest"), ACCOUNT_ID
    ).select(PERSON_ID, "smallest")
    components = connected_components(edges).toDF(PERSON_ID, "component")

    def with_group_id(df: DataFrame) -> DataFrame:
        return df.join(components, PERSON_ID, "left").withColumn(
            "group_id", F.coalesce("component", PERSON_ID)
        )

    people = materialize(
        with_group_id(ownerships.select(PERSON_ID).distinct()).select(
            PERSON_ID, "group_id"
        )
    )
    group_accounts = with_group_id(accounts).select(ACCOUNT_ID, "group_id")
    group_orders = (
        salted_join(shop.orders, group_accounts, ACCOUNT_ID)
        .select("order_id", "group_id")
        .distinct()
    )
    group_counts = (
        union_all([people, group_accounts, group_orders])
        .groupBy("group_id")
        .agg(
            F.count(PERSON_ID).alias("group_people"),
            F.count(ACCOUNT_ID).alias("group_accounts"),
            F.count("order_id").alias("group_orders"),
        )
    )
    return salted_join(people, group_counts, "group_id").select(
        PERSON_ID, *group_counts.columns
    )
