"""Product lines: batch flattening, price validation and sales analytics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ardoise.functions.dates import parse_iso_date
from ardoise.functions.labels import is_sale
from ardoise.functions.money import MONEY_SUM_TYPE, money_sum, is_negligible
from ardoise.functions.text import normalize_text
from ardoise.operators.core.baskets import find_frequent_pairs
from ardoise.operators.core.blocks import reserve_id_ranges
from ardoise.operators.core.joins import skew_join
from ardoise.operators.core.ranking import top_n_per_key
from ardoise.sources.scratch import materialize
from ardoise.sources.tables import ACCOUNT_KEY


def _with_normalized_product(lines: DataFrame) -> DataFrame:
    """Drop lines with no product name and add ``product``, normalized for case and whitespace."""
    return lines.where(F.col("produit").rlike(r"(?U)\S")).withColumn(
        "product", normalize_text("produit")
    )


def explode_batch_lines(batches: DataFrame) -> DataFrame:
    """Explode batches into product lines, each with its 1-based position in the batch."""
    return (
        batches.select(
            "batch_id", *ACCOUNT_KEY, F.posexplode("entries").alias("at", "entry")
        )
        .where("entry IS NOT NULL")
        .selectExpr("batch_id", "at + 1 AS entry_no", *ACCOUNT_KEY, "entry.*")
    )


def line_count() -> Column:
    """Return the number of non-null lines in a batch."""
    return F.size(F.array_compact(F.coalesce("entries", F.array())))


def assign_line_ids(batches: DataFrame, last_id: int) -> DataFrame:
    """Explode deduplicated batches, giving each batch's lines consecutive IDs after ``last_id``."""
    with_counts = batches.withColumn("line_count", line_count())
    positions_expr = "filter(transform(entries, (entry, at) -> at + 1), at -> entries[at - 1] IS NOT NULL)"
    lines_expr = f"transform({positions_expr}, at -> named_struct('entry_no', at, 'entry', entries[at - 1]))"
    return (
        reserve_id_ranges(with_counts, ["batch_id"], "line_count", after=last_id)
        .selectExpr(
            "id_before",
            "batch_id",
            *ACCOUNT_KEY,
            f"posexplode({lines_expr}) AS (at, line)",
        )
        .selectExpr(
            "id_before + at + 1 AS row_id",
            "batch_id",
            "line.entry_no",
            *ACCOUNT_KEY,
            "line.entry.*",
        )
    )


def with_origin(products: DataFrame) -> DataFrame:
    """Identify both pre-existing and batch lines by ``origin``, ``source_id`` and ``entry_no``."""
    id_cols = ("row_id", "batch_id", "entry_no")
    return products.selectExpr(
        "if(batch_id IS NULL, 'stored', 'batch') AS origin",
        "coalesce(batch_id, row_id) AS source_id",
        "coalesce(entry_no, 0) AS entry_no",
        *(name for name in products.columns if name not in id_cols),
    )


def find_price_errors(products: DataFrame) -> DataFrame:
    """Return lines with an invalid discount, net unit price or total, with the first failed check."""
    discount = F.coalesce("remise", F.lit(0))
    # A narrow decimal type keeps the multiplication below within Spark's precision, avoiding rounding.
    discount_factor = (100 - discount).try_cast("decimal(7,4)") * F.expr("0.01")
    net_price = F.col("prix_unitaire_remise")
    net_price_diff = net_price - F.col("prix_unitaire") * discount_factor
    total_diff = F.col("total") - F.col("quantite") * net_price
    error_type = (
        F.when(total_diff.isNull() | F.isnull("prix_unitaire"), "incomplete")
        .when(~discount.between(0, 100), "bad_discount")
        .when(~is_negligible(net_price_diff), "net_price")
        .when(~is_negligible(total_diff), "line_total")
    )
    checked = products.select(
        "row_id", *ACCOUNT_KEY, "produit", error_type.alias("fault")
    )
    return checked.where("fault IS NOT NULL")


def reconcile_with_sales(products: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compare daily product totals with ledger sales for each account that has product lines."""
    lines = products.where("nom IS NOT NULL AND date_text IS NOT NULL")
    itemised_accounts = lines.select(*ACCOUNT_KEY).distinct()
    sales = skew_join(
        ledger.where(is_sale()),
        itemised_accounts,
        ACCOUNT_KEY,
        "left_semi",
        by=["row_id"],
    )
    columns = [*ACCOUNT_KEY, "date_text", "total"]
    combined = lines.selectExpr(*columns, "true AS is_line").union(
        sales.selectExpr(*columns, "false")
    )
    is_line = F.col("is_line")
    difference = (money_sum("total", is_line) - money_sum("total", ~is_line)).cast(
        MONEY_SUM_TYPE
    )
    status = (
        F.when(F.bool_and(~is_line), "no_products")
        .when(F.bool_and(is_line), "no_sales")
        .when(is_negligible(difference), "balanced")
        .otherwise("unbalanced")
    )
    return combined.groupBy(*ACCOUNT_KEY, "date_text").agg(
        money_sum("total", is_line).alias("product_total"),
        money_sum("total", ~is_line).alias("sales_total"),
        difference.alias("difference"),
        status.alias("status"),
    )


def rank_products_by_revenue(products: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` products by revenue for each pharmacy and year."""
    year_keys = ["tenant_id", "year_no"]
    yearly_sales = (
        _with_normalized_product(products)
        .withColumn("year_no", F.year(parse_iso_date("date_text")))
        .where("year_no IS NOT NULL")
        .groupBy(*year_keys, "product")
        .agg(
            money_sum("total").alias("revenue"),
            F.coalesce(F.sum("quantite"), F.lit(0)).alias("quantity"),
            F.count_distinct("nom").alias("buyer_count"),
        )
    )
    return top_n_per_key(
        yearly_sales, year_keys, [F.desc("revenue"), "product"], top_n
    ).select(*year_keys, "rank_no", "product", "revenue", "quantity", "buyer_count")


def find_frequent_products(products: DataFrame, min_percent: int) -> DataFrame:
    """Return the products that appear on at least ``min_percent`` percent of all lines.

    Each task's partial aggregate is bounded by the catalog size, so no sketch is needed and the
    estimate is exact. Names are normalized once per distinct spelling rather than once per line.
    """
    counts = (
        _with_normalized_product(products.groupBy("produit").count())
        .groupBy("product")
        .agg(F.sum("count").alias("line_estimate"))
    )
    return counts.withColumn(
        "all_lines", counts.agg(F.sum("line_estimate")).scalar()
    ).where(F.col("line_estimate") * 100 >= F.col("all_lines") * min_percent)


def compute_product_associations(batches: DataFrame, min_baskets: int) -> DataFrame:
    """Compute confidence and lift for ordered product pairs in at least ``min_baskets`` baskets.

    A basket is the set of products with the same sale reference within an account.
    """
    lines = _with_normalized_product(
        explode_batch_lines(batches).where("reference IS NOT NULL")
    )
    basket_key = F.to_json(
        F.array(F.col("tenant_id").cast("string"), "nom", "reference")
    )
    items = materialize(
        lines.select(
            basket_key.alias("basket"), F.col("product").alias("item")
        ).distinct()
    )
    total_baskets = items.agg(F.count_distinct("basket")).scalar()
    ordered_pairs_expr = """stack(2,
        item_a, item_b, support_a, support_b,
        item_b, item_a, support_b, support_a
    ) AS (product_a, product_b, with_a, with_b)"""
    confidence = F.col("shared") / F.col("with_a")
    return (
        find_frequent_pairs(items, min_baskets)
        .selectExpr("shared", ordered_pairs_expr)
        .select(
            "product_a",
            "product_b",
            F.col("shared").alias("basket_count"),
            confidence.alias("confidence"),
            (confidence / (F.col("with_b") / total_baskets)).alias("lift"),
        )
    )
