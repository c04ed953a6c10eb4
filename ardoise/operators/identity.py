"""Entity resolution. Tables are keyed by name, so homonyms, renames and typos mix up accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ardoise.functions.contacts import login_slug, store_name
from ardoise.functions.text import normalize_text
from ardoise.operators.accounts import get_last_balances
from ardoise.operators.core.blocks import (
    assign_blocks,
    join_block_aggregates,
    aggregate_blocks,
)
from ardoise.operators.core.components import connected_components
from ardoise.operators.core.edit_distance import find_similar_pairs
from ardoise.operators.core.joins import skew_join
from ardoise.sources.scratch import materialize
from ardoise.sources.tables import ACCOUNT_KEY, CUSTOMER_KEY

CONTACT_MATCH_COLUMNS = ("email", "telephone", "immatriculation")


def _node_expr(column: str) -> str:
    """Return SQL for a graph node ID, prefixed so equal values in different columns stay distinct."""
    return f"concat('{column}=', {column})"


def _get_component_members(edges: DataFrame) -> DataFrame:
    """Return each node's ``kind``, ``value`` and component, ready for ``aggregate_blocks``."""
    node_parts = F.split("node", "=", 2)
    nodes = assign_blocks(connected_components(edges, "tenant_id"), F.xxhash64("node"))
    return nodes.withColumns({"kind": node_parts[0], "value": node_parts[1]})


def derive_store_names(pharmacies: DataFrame) -> DataFrame:
    """Derive each pharmacy's store name from its login and count the pharmacies that share it."""
    with_slug = assign_blocks(pharmacies, "tenant_id").withColumn(
        "slug", login_slug("login_email")
    )
    slug_counts = aggregate_blocks(
        with_slug, ["slug"], F.count("*").alias("tenant_count")
    )
    return join_block_aggregates(with_slug, slug_counts, ["slug"]).select(
        "tenant_id",
        "slug",
        store_name("login_email").alias("store_name"),
        "tenant_count",
        (F.col("tenant_count") > 1).alias("collides"),
    )


def find_homonyms(
    cards: DataFrame, directory: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Return the names shared by multiple customers of a pharmacy, with each name's stored balance."""
    duplicate_names = (
        cards.groupBy(*ACCOUNT_KEY)
        .agg(
            F.count("*").alias("key_count"),
            F.array_join(F.sort_array(F.collect_list("client_key")), ",").alias(
                "client_keys"
            ),
        )
        .where("key_count > 1")
    )
    stored_keys = directory.selectExpr(*ACCOUNT_KEY, "client_key AS stored_key")
    balances = get_last_balances(ledger).selectExpr(
        *ACCOUNT_KEY, "balance AS balance_at_stake"
    )
    return duplicate_names.join(stored_keys, ACCOUNT_KEY, "left").join(
        balances, ACCOUNT_KEY, "left"
    )


def cluster_by_contact(cards: DataFrame) -> DataFrame:
    """Cluster each pharmacy's contact cards that are transitively linked by shared contact details."""
    # A self-loop keeps cards with no contact details in the graph.
    target_nodes = ", ".join(map(_node_expr, ("client_key", *CONTACT_MATCH_COLUMNS)))
    edges = cards.selectExpr(
        "tenant_id",
        f"{_node_expr('client_key')} AS a",
        f"explode(array_compact(array({target_nodes}))) AS b",
    )
    members = _get_component_members(edges).where("kind = 'client_key'")
    clusters = aggregate_blocks(
        members,
        ["component"],
        F.min("value").alias("cluster_key"),
        F.count("*").alias("cluster_size"),
    )
    return join_block_aggregates(members, clusters, ["component"]).selectExpr(
        "tenant_id", "value AS client_key", "cluster_key", "cluster_size"
    )


def build_lineages(name_key_pairs: DataFrame) -> DataFrame:
    """Group names and customer keys that are linked, directly or transitively, into lineages.

    ``name_key_pairs`` has ``tenant_id``, ``nom`` and ``client_key``. A name's ledger can be migrated
    to a key unambiguously only if its lineage contains no other key.
    """
    edges = (
        name_key_pairs.where("client_key IS NOT NULL")
        .selectExpr(
            "tenant_id", f"{_node_expr('nom')} AS a", f"{_node_expr('client_key')} AS b"
        )
        .distinct()
    )
    members = _get_component_members(edges)
    is_name = F.col("kind") == "nom"
    lineage_stats = aggregate_blocks(
        members,
        ["component"],
        F.min(F.when(~is_name, F.col("value"))).alias("lineage_key"),
        F.count_if(is_name).alias("name_count"),
        F.count_if(~is_name).alias("key_count"),
    )
    return join_block_aggregates(
        members.where(is_name), lineage_stats, ["component"]
    ).selectExpr(
        "tenant_id",
        "value AS nom",
        "lineage_key",
        "name_count",
        "key_count",
        "key_count = 1 AS unambiguous",
    )


def check_migration_eligibility(
    account_summaries: DataFrame, lineages: DataFrame
) -> DataFrame:
    """Determine whether each account can be migrated to a customer key.

    If several accounts map to the same key, the one with the latest ledger row takes precedence.
    """
    unambiguous_key = F.when(F.col("unambiguous"), F.col("lineage_key"))
    accounts = materialize(
        account_summaries.join(lineages, ACCOUNT_KEY, "left").withColumn(
            "client_key", unambiguous_key
        )
    )
    precedence = F.struct(F.isnull("last_row_id"), F.bitwise_not("last_row_id"), "nom")
    surviving_accounts = accounts.groupBy(*CUSTOMER_KEY).agg(
        F.min_by("nom", precedence).alias("heir")
    )
    status = (
        F.when(F.isnull("lineage_key"), "no_key")
        .when(~F.col("unambiguous"), "ambiguous")
        .when(F.col("nom") != F.col("heir"), "superseded")
        .otherwise("moved")
    )
    return skew_join(
        accounts, surviving_accounts, CUSTOMER_KEY, "left", by=["nom"]
    ).select(
        *ACCOUNT_KEY,
        status.alias("status"),
        "client_key",
        "ledger_count",
        "product_count",
        "last_solde",
        "closing",
    )


def find_similar_names(directory: DataFrame) -> DataFrame:
    """Return each pharmacy's name pairs within edit distance 2, after normalizing case and spacing."""
    items = directory.select(
        F.col("tenant_id").alias("scope"),
        normalize_text("nom").alias("text"),
        F.struct("nom", "client_key").alias("item"),
    )
    return find_similar_pairs(items).selectExpr(
        "scope AS tenant_id",
        "item_a.nom AS nom_a",
        "item_b.nom AS nom_b",
        "distance",
        "coalesce(item_a.client_key = item_b.client_key, false) AS same_key",
    )
