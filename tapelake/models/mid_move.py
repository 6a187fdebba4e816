"""Predict the direction of the mid price at the next snapshot from order book features."""

import math

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lag, lead, lit, signum, try_divide, when

from tapelake.folders import Folder
from tapelake.functions.market import mid_price
from tapelake.functions.numbers import zero_if_null
from tapelake.functions.time import SECOND, TimestampLike, micros, time_literal
from tapelake.operators.ordering import TIME_BLOCK, with_overlapping_blocks

NEXT_QUOTE_WITHIN = 45 * SECOND

_SMALLEST_MOVE = 1e-9
_UNTRAINED = "UNTRAINED"


def build_move_examples(quotes: DataFrame) -> DataFrame:
    """Return the quotes whose mid price changes at the next quote, with ``went_up``, ``next_ts`` and ``signals``.

    The signals use only the current and previous quotes, so there is no look-ahead.
    """
    with_mid = quotes.withColumn("mid", mid_price())
    blocks = with_overlapping_blocks(
        with_mid,
        micros("ts"),
        TIME_BLOCK,
        back=NEXT_QUOTE_WITHIN,
        ahead=NEXT_QUOTE_WITHIN,
    )
    window = Window.partitionBy("block", "symbol").orderBy("ts")
    shifts = {"previous": lag, "next": lead}
    with_adjacent = blocks.withColumns(
        {
            f"{prefix}_{name}": shift(name).over(window)
            for prefix, shift in shifts.items()
            for name in ("ts", "mid")
        }
    )
    mid = col("mid")
    move = col("next_mid") - col("mid")
    previous_direction = when(
        micros("ts") - micros("previous_ts") <= NEXT_QUOTE_WITHIN,
        signum(mid - col("previous_mid")),
    )
    signals = array(
        "imbalance",
        _imbalance_at(1),
        _imbalance_at(5),
        zero_if_null(previous_direction),
    )
    has_next_quote = micros("next_ts") - micros("ts") <= NEXT_QUOTE_WITHIN
    return with_adjacent.filter(
        col("is_home") & has_next_quote & (F.abs(move) > _SMALLEST_MOVE * mid)
    ).select(
        "symbol", "ts", "next_ts", (move > 0).alias("went_up"), signals.alias("signals")
    )


def train_move_model(
    examples: DataFrame, cutoff: TimestampLike, folder: Folder
) -> None:
    """Fit and save a logistic regression on the examples whose label was known before ``cutoff``.

    The lasso penalty matches the sampling noise, so only clearly predictive signals are selected on a short history.
    """
    labelled = examples.filter(col("next_ts") < time_literal(cutoff))
    class_counts = dict(labelled.groupBy("went_up").count().collect())
    if len(class_counts) < 2:
        folder.mark(_UNTRAINED)
        return
    training = labelled.withColumns(
        {"features": array_to_vector("signals"), "label": col("went_up").cast("double")}
    )
    penalty = 0.5 / math.sqrt(sum(class_counts.values()))
    LogisticRegression(regParam=penalty, elasticNetParam=1.0, tol=1e-4).fit(
        training
    ).save(folder.path)


def score_moves(examples: DataFrame, folder: Folder) -> DataFrame:
    """Return each example's ``p_up`` from the saved model, or 0.5 if the training data had fewer than two classes."""
    if (folder / _UNTRAINED).exists():
        scored = examples.withColumn("p_up", lit(0.5))
    else:
        model = LogisticRegressionModel.load(folder.path)
        predictions = model.transform(
            examples.withColumn("features", array_to_vector("signals"))
        )
        scored = predictions.withColumn("p_up", vector_to_array("probability")[1])
    return scored.select("symbol", "ts", "went_up", "p_up")


def _imbalance_at(level: int) -> Column:
    bid_qty = col(f"bid_cum_qty_{level}")
    ask_qty = col(f"ask_cum_qty_{level}")
    return zero_if_null(try_divide(bid_qty - ask_qty, F.abs(bid_qty) + F.abs(ask_qty)))
