"""Lookup tables that map between products, wallet keys and game types."""

from collections.abc import Callable
from functools import cached_property
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    isnull,
    lit,
    sort_array,
    when,
)
from pyspark.sql.types import ArrayType

from tallyhouse.functions.text import lower_case
from tallyhouse.operators.grouping import first_per_key
from tallyhouse.schemas import ID
from tallyhouse.session import collect_to_local_df
from tallyhouse.sources.files import Location

CATALOG_TABLES = ("products", "product_rules", "game_aliases")
# A lookup is broadcast only if each of its source tables is at most this size in storage.
MAX_BROADCAST_BYTES = 1 << 20
# Estimated row size for tables read from a database instead of files.
BYTES_PER_ROW = 100


class Catalog:
    """Lookups derived from the tables ``products``, ``product_rules`` and ``game_aliases``.

    Spark overestimates the size of a join of three tiny tables and would shuffle all bets to join
    with it. The lookups therefore get a broadcast hint, but only if their source tables pass a
    size check; otherwise Spark chooses the join strategy as usual.
    """

    def __init__(
        self,
        load_table: Callable[[str], DataFrame],
        broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ):
        self._table = load_table
        self._broadcast_bytes = broadcast_bytes
        self._small: dict[str, bool] = {}

    @cached_property
    def all_products(self) -> DataFrame:
        """All products, including retired ones, with their rules and ``wallet_key``."""
        products = self._table("products")
        if self._is_small("products"):
            # A single partition can be grouped without a shuffle.
            products = products.coalesce(1)
        rules = self._lookup(self._table("product_rules"), "product_rules")
        case_preserved_name = when(col("keep_case"), col("product_name"))
        wallet_key = coalesce(
            "legacy_key", case_preserved_name, lower_case("product_name")
        )
        return products.join(rules, "product_id", "left").withColumn(
            "wallet_key", wallet_key
        )

    @cached_property
    def live_products(self) -> DataFrame:
        """Active products; ``wallet_product_id`` is the product whose wallet they use."""
        wallet_product_id = coalesce("shares_with", "product_id").alias(
            "wallet_product_id"
        )
        return self._live.select(
            "product_id", "product_name", "wallet_key", wallet_product_id
        )

    @cached_property
    def game_map(self) -> DataFrame:
        """Mapping of each game type to a single product.

        A product matches the game type aliases listed under its wallet key, falling back to its own
        name. Alias matches take precedence over name matches, and ties go to the lowest product id.
        """
        aliases = self._lookup(self._table("game_aliases"), "game_aliases")
        candidates = self.live_products.join(aliases, "wallet_key", "left").select(
            explode(coalesce("game_types", array("product_name"))).alias("game_type"),
            "product_id",
            "wallet_key",
            "wallet_product_id",
            isnull("game_types").alias("by_name"),
        )
        valid_candidates = candidates.filter("game_type IS NOT NULL")
        deduplicated = first_per_key(
            valid_candidates, ["game_type"], ["by_name", "product_id"]
        )
        return deduplicated.withColumn("from_alias", ~col("by_name")).drop("by_name")

    @cached_property
    def wallet_of_game(self) -> DataFrame:
        """Lookup ``game_type, product_id``: the wallet that a game is played from."""
        return self.as_lookup(
            self.game_map.selectExpr("game_type", "wallet_product_id AS product_id")
        )

    @cached_property
    def provider_of_game(self) -> DataFrame:
        """Lookup ``game_type, product_id``: the product that offers a game."""
        return self.as_lookup(self.game_map.select("game_type", "product_id"))

    @cached_property
    def product_of_key(self) -> DataFrame:
        """Lookup ``wallet_key, product_id, wallet_product_id``, keeping the lowest id per key."""
        products = self.live_products.drop("product_name")
        deduplicated = first_per_key(products, ["wallet_key"], ["product_id"])
        return self._lookup(deduplicated, "products", "product_rules")

    @cached_property
    def key_of_product(self) -> DataFrame:
        """Lookup ``product_id, wallet_key`` for active products."""
        wallet_keys = self.live_products.select("product_id", "wallet_key")
        return self._lookup(wallet_keys, "products", "product_rules")

    @cached_property
    def sharing_products(self) -> DataFrame:
        """Lookup ``product_id, shares_with`` for products that use another product's wallet."""
        return self._rules_where("shares_with IS NOT NULL", "shares_with")

    @cached_property
    def refunding_products(self) -> DataFrame:
        """Lookup ``product_id`` for wallets that receive the sports provider's refunds."""
        return self._rules_where("takes_refunds")

    @cached_property
    def exempt_products(self) -> DataFrame:
        """Lookup ``product_id, audit_exempt`` for products that pay unrecorded prizes."""
        return self._rules_where("audit_exempt", "audit_exempt")

    def live_ids(self) -> Column:
        """Return the ids of all active products as a sorted array."""
        return _sorted_product_ids(self._live)

    def own_wallet_ids(self) -> Column:
        """Return the ids of active products that have their own wallet as a sorted array."""
        return _sorted_product_ids(self._live.filter("shares_with IS NULL"))

    def refunding_ids(self) -> Column:
        """Return the ids of products receiving the sports provider's refunds as a sorted array."""
        return _sorted_product_ids(self._table("product_rules").filter("takes_refunds"))

    def as_lookup(self, df: DataFrame) -> DataFrame:
        """Add a broadcast hint to ``df`` if all catalog tables are small enough.

        ``df`` should have only a row or two per product or game type.
        """
        return self._lookup(df, *CATALOG_TABLES)

    @cached_property
    def _live(self) -> DataFrame:
        return self.all_products.filter("is_retired IS NOT TRUE")

    def _rules_where(self, condition: str, *columns: str) -> DataFrame:
        rules = self._table("product_rules").filter(condition)
        return self._lookup(rules.select("product_id", *columns), "product_rules")

    def _lookup(self, df: DataFrame, *source_tables: str) -> DataFrame:
        return broadcast(df) if all(map(self._is_small, source_tables)) else df

    def _is_small(self, table_name: str) -> bool:
        if table_name not in self._small:
            self._small[table_name] = _is_within_size_limit(
                self._table(table_name), self._broadcast_bytes
            )
        return self._small[table_name]


class CachedCatalog(Catalog):
    """A catalog for multi-step jobs that computes broadcast-sized lookups once and caches them."""

    def own_wallet_ids(self) -> Column:
        return self._own_wallet_ids

    @cached_property
    def _own_wallet_ids(self) -> Column:
        ids = super().own_wallet_ids()
        if not self._is_small("products"):
            return ids
        (collected_ids,) = (
            self._live.sparkSession.range(1, numPartitions=1).select(ids).first()
        )
        return lit(collected_ids).cast(ArrayType(ID))

    def _lookup(self, df: DataFrame, *source_tables: str) -> DataFrame:
        is_small = all(map(self._is_small, source_tables))
        return super()._lookup(
            collect_to_local_df(df) if is_small else df, *source_tables
        )


def _sorted_product_ids(products: DataFrame) -> Column:
    return products.agg(sort_array(collect_list("product_id"))).scalar()


def _is_within_size_limit(df: DataFrame, max_bytes: int) -> bool:
    """Check that ``df`` fits in ``max_bytes``, by file size or, without files, by row count."""
    files = df.inputFiles()
    if not files:
        max_rows = max_bytes // BYTES_PER_ROW
        return df.limit(max_rows + 1).count() <= max_rows
    sizes = (Location(df.sparkSession, unquote(file)).size() for file in files)
    return all(running_total <= max_bytes for running_total in accumulate(sizes))
