"""Resumable build of the feature tables and matrices."""

from collections.abc import Callable
from functools import cache, cached_property, partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from rebasket.features.history import target_orders
from rebasket.features.matrix import FeatureTables, assemble_matrix, lean_pair_totals
from rebasket.features.pair import PAIR_KEY_COLUMNS, describe_pairs
from rebasket.features.product import describe_products, product_totals
from rebasket.features.user import build_user_feature_table, order_counts, user_totals
from rebasket.functions.counts import total
from rebasket.functions.orders import SPLIT_CODES, TEST, TRAIN
from rebasket.operators.joins import require_unique
from rebasket.session import run_concurrently
from rebasket.sources import folders
from rebasket.sources.shop import Shop
from rebasket.sources.workspace import Workspace


class FeatureBuild:
    """Builds and persists each stage on first access, and always returns the persisted table.

    Completed stages in the workspace are reused if they were built from the same inputs. Repeating a call
    after a crash therefore resumes the run, and jobs that share a workspace share its matrices.
    """

    def __init__(self, shop: Shop, workspace: Workspace):
        self.shop = shop
        self.workspace = workspace
        self.stamp = shop.stamp
        self.reused: dict[str, bool] = {}

    def _holds(self, name: str) -> bool:
        latest = self.workspace.output(name).latest()
        return latest is not None and latest.batch == self.stamp

    def stored(self, name: str) -> DataFrame | None:
        """Return a stage if it is already persisted for these inputs, otherwise None. Never triggers a build."""
        return self.workspace.table(name).read() if self._holds(name) else None

    def stage(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        table = self.workspace.table(name)
        is_stored = self._holds(name)
        self.reused.setdefault(name, is_stored)
        return table.read() if is_stored else table.replace(compute(), self.stamp)

    @cached_property
    def features(self) -> FeatureTables:
        """The three feature tables. Raises on duplicate keys, which would multiply matrix rows."""
        # Persist the totals as a stage too, so a restart does not repeat the join of lines and orders.
        get_totals = cache(
            lambda: self.stage("pair_totals", partial(lean_pair_totals, self.shop))
        )
        products, users = run_concurrently(
            self.workspace.spark,
            [
                partial(
                    self._unique_stage,
                    "product_features",
                    ["product_id"],
                    self._product_features,
                ),
                partial(
                    self._unique_stage,
                    "user_features",
                    ["user_id"],
                    lambda: self._user_features(get_totals()),
                ),
            ],
        )
        pairs = self.stage("pair_features", lambda: describe_pairs(get_totals()))
        # Newly built pairs are grouped by their key and already unique, so skip the check and its shuffle.
        if self.reused["pair_features"]:
            require_unique(pairs, PAIR_KEY_COLUMNS, "pair_features")
        return FeatureTables(products, users, pairs)

    @cached_property
    def train_matrix(self) -> DataFrame:
        return self.stage("train_matrix", partial(self._matrix, TRAIN))

    @cached_property
    def test_matrix(self) -> DataFrame:
        return self.stage("test_matrix", partial(self._matrix, TEST))

    @property
    def whole_matrix(self) -> DataFrame:
        self.store_matrices()
        return self.train_matrix.unionByName(self.test_matrix)

    def store_matrices(self) -> None:
        """If neither matrix is persisted yet, build both in a single join so the pairs are shuffled only once."""
        if self._holds("train_matrix") or self._holds("test_matrix"):
            return
        spark = self.workspace.spark
        matrix = self._matrix(TRAIN, TEST).withColumn("split", col("eval_set"))
        staging_path = self.workspace.output("splitting").publish(
            matrix.write.partitionBy("split").parquet
        )
        for split in (TRAIN, TEST):
            name = f"{split}_matrix"
            partition_path = f"{staging_path}/split={SPLIT_CODES[split]}"
            self.reused[name] = False
            if folders.exists(spark, partition_path):
                folders.make_folder(spark, self.workspace.path(name))
                self.workspace.output(name).publish(
                    partial(folders.move, spark, partition_path), self.stamp
                )

    def finish(self) -> DataFrame:
        """Complete all five stages and return metrics for each persisted table.

        ``line_total`` is the number of order lines a table accounts for, used to detect dropped or duplicated rows.
        """
        self.store_matrices()
        stages = {
            "product_features": (self.features.products, "p_total_orders"),
            "user_features": (self.features.users, "u_total_products"),
            "pair_features": (self.features.pairs, "up_orders"),
            "train_matrix": (self.train_matrix, "up_orders"),
            "test_matrix": (self.test_matrix, "up_orders"),
        }
        stage_metrics = (
            table.agg(
                lit(name).alias("stage"),
                lit(self.reused[name]).alias("reused"),
                count("*").alias("n_rows"),
                total(line_count_col).alias("line_total"),
            )
            for name, (table, line_count_col) in stages.items()
        )
        return reduce(DataFrame.unionByName, stage_metrics)

    def _unique_stage(
        self, name: str, key: list[str], compute: Callable[[], DataFrame]
    ) -> DataFrame:
        df = self.stage(name, compute)
        require_unique(df, key, name)
        return df

    def _product_features(self) -> DataFrame:
        return describe_products(
            product_totals(self.shop.prior_lines), self.shop.products
        )

    def _user_features(self, pair_totals: DataFrame) -> DataFrame:
        return build_user_feature_table(
            user_totals(pair_totals, self.shop.products), order_counts(self.shop.orders)
        )

    def _matrix(self, *splits: str) -> DataFrame:
        labels = self.shop.train_lines if TRAIN in splits else None
        return assemble_matrix(
            target_orders(self.shop.orders, *splits), self.features, labels
        )
