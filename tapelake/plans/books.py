"""Plans that build order books from raw depth snapshots, step by step, and compute metrics from stored books."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tapelake.functions.market import mid_price
from tapelake.operators import books, liquidity
from tapelake.operators.slicing import top_levels
from tapelake.operators.ticks import explode_ticks
from tapelake.schemas import LEVEL_FIELDS
from tapelake.sources.dataset import Dataset

_BOOK_KEY = ("symbol", "ts", "tick_size")


def top_of_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best bid, best ask, mid price and spread of each usable snapshot."""
    best_prices = (
        Dataset(spark, data_dir)
        .usable_snapshots()
        .select("symbol", "ts", "best_bid", "best_ask")
    )
    return books.with_spread(best_prices.withColumn("mid", mid_price()))


def tick_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each usable snapshot into one row per tick size allowed for its symbol."""
    dataset = Dataset(spark, data_dir)
    return explode_ticks(
        dataset.usable_snapshots(), dataset.table("tick_config")
    ).select(*_BOOK_KEY, "snapshot_id")


def bucket_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the full depth of each usable snapshot into price buckets at each tick size."""
    return _load_buckets(Dataset(spark, data_dir)).select(
        *_BOOK_KEY, "side", "price", col("qty").cast("double")
    )


def cumulative_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 price buckets per side, ranked, with cumulative quantity and notional."""
    return books.build_ladders(_load_buckets(Dataset(spark, data_dir))).select(
        *_BOOK_KEY, "side", "level_no", *LEVEL_FIELDS
    )


def build_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one wide, 15-level book row per usable snapshot and tick size, with spread, imbalance and depth ratio."""
    return books.flatten_levels(
        books.build_books(Dataset(spark, data_dir).usable_with_ticks(), "ticks").drop(
            "snapshot_id"
        )
    )


def project_levels(spark: SparkSession, data_dir: str, levels: int = 5) -> DataFrame:
    """Select the prices and quantities of the top ``levels`` levels of each stored book."""
    return top_levels(Dataset(spark, data_dir).current_books(), levels)


def latest_book(spark: SparkSession, data_dir: str, levels: int = 3) -> DataFrame:
    """Return the top levels of the latest stored book for each symbol and tick size."""
    latest_books = liquidity.get_latest_books(
        Dataset(spark, data_dir).table("order_books")
    )
    return top_levels(latest_books, levels, ["price", "qty", "cum_usd"])


def unpivot_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot stored books to one row per level, so the schema doesn't depend on the number of levels collected."""
    return liquidity.explode_priced_levels(Dataset(spark, data_dir).nested_books())


def book_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return imbalance, depth and liquidity time series for each symbol and tick size."""
    return liquidity.depth_series(Dataset(spark, data_dir).current_books())


def book_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean imbalance, spread and liquidity over the last 100 books for each symbol and tick size."""
    return liquidity.recent_averages(Dataset(spark, data_dir).current_books())


def spread_bps_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact spread distribution, in basis points, per symbol and tick size."""
    return liquidity.describe_spreads(Dataset(spark, data_dir).current_books())


def spread_bps_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate spread quantiles without sorting."""
    return liquidity.sketch_spreads(Dataset(spark, data_dir).current_books())


def depth_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and peak resting quantity per hour and price bucket."""
    return liquidity.hourly_depth(Dataset(spark, data_dir).nested_books())


def depth_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quantity added and removed on each side between consecutive books."""
    return liquidity.depth_flow(Dataset(spark, data_dir).nested_books())


def fill_cost(spark: SparkSession, data_dir: str, budget: int = 1000) -> DataFrame:
    """Compute the average fill price for buying or selling ``budget``, in quote currency, against each usable snapshot."""
    return liquidity.cost_to_fill(Dataset(spark, data_dir).usable_snapshots(), budget)


def _load_buckets(dataset: Dataset) -> DataFrame:
    return books.bucket_levels(dataset.usable_with_ticks(), "ticks")
