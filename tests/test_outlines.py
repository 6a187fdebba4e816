"""Test that the span prefilter keeps every timestamp within a span and drops most that are far from all spans."""

import random
from datetime import datetime, timedelta

import pytest

from tapelake.operators.outlines import build_span_prefilter
from tapelake.schemas import READ_REQUEST
from tests.builders import make_df, trade, make_trade_log, values

# Every six hours for 300 days, covering both sides of the Unix epoch.
TIMES = [datetime(1969, 9, 1) + timedelta(hours=6 * step) for step in range(1200)]


def filter_by_outline(spans):
    """Return the (symbol, ts) pairs that pass the prefilter for the given (symbol, start, end) spans."""
    rows = [
        dict(zip(("symbol", "start_time", "end_time"), span, strict=True))
        for span in spans
    ]
    prefilter_df, predicate = build_span_prefilter(make_df(READ_REQUEST, rows))
    log = make_trade_log(
        *(
            trade(1, ts, symbol=symbol)
            for symbol in {span[0] for span in spans}
            for ts in [*TIMES, None]
        )
    )
    return set(
        values(log.join(prefilter_df, "symbol").filter(predicate), "symbol", "ts")
    )


def expected_in_spans(spans):
    return {
        (symbol, ts)
        for symbol, start, end in spans
        for ts in TIMES
        if (start or ts) <= ts <= (end or ts)
    }


@pytest.mark.parametrize(
    ("no_start", "no_end"), [(0, 0), (0.2, 0), (0, 0.2), (0.3, 0.3)]
)
def test_prefilter_has_no_false_negatives(no_start, no_end):
    rng, spans = random.Random(0), []
    for _ in range(60):
        start = rng.choice(TIMES)
        end = start + timedelta(days=rng.choice([-1, 0, 0.5, 3, 62, 63, 64, 100]))
        bounds = (
            None if rng.random() < null_rate else ts
            for ts, null_rate in ((start, no_start), (end, no_end))
        )
        spans.append((f"S{rng.randrange(20)}", *bounds))
    actual = filter_by_outline(spans)
    assert actual >= expected_in_spans(spans)
    assert all(ts for _, ts in actual)


def test_prefilter_excludes_gaps_between_distant_spans():
    spans = [
        ("OPEN", None, TIMES[10]),
        ("OPEN", TIMES[600], TIMES[610]),
        ("OPEN", TIMES[1190], None),
    ]
    spans += [
        ("DAYS", TIMES[400], TIMES[403]),
        ("DAYS", TIMES[600], TIMES[607]),
        ("REVERSED", TIMES[9], TIMES[1]),
    ]
    assert filter_by_outline(spans) == expected_in_spans(spans)
