"""Tests for decoding raw responses and untyped text. The malformed payloads are synthetic."""

import json

import pytest

from tapelake.sources.depth import (
    decode_snapshots,
    explode_depth_levels,
    validate_snapshots,
    rejected_snapshots,
    usable_snapshots,
)
from tapelake.sources.pages import (
    decode_pages,
    fetched_trades,
    extract_page_trades,
    rejected_pages,
)
from tests.builders import (
    at,
    to_compact_json,
    page,
    pages,
    record,
    make_snapshot,
    snapshots,
    trade,
    values,
)

VALID_RECORD = record(trade(7, "02:30:00.123", 1.5, 2))


def make_two_record_payload(**overrides) -> str:
    return to_compact_json([VALID_RECORD, VALID_RECORD | overrides])


def test_record_field_names_are_case_sensitive():
    decoded_df = decode_pages(
        pages(
            page(
                3,
                trade(
                    7, "02:30:00.123", 1.5, 2, is_buyer_maker=True, is_best_match=False
                ),
            )
        )
    )
    assert values(extract_page_trades(decoded_df)) == [
        (7, at("02:30:00.123"), "AAA", 1.5, 2.0, 7, 7, True, False, 3, 1)
    ]


def test_rejects_page_if_any_part_is_malformed():
    valid = [
        "[]",
        " [ ]\n",
        json.dumps([VALID_RECORD], indent=1, sort_keys=True),
        make_two_record_payload(p="0", q="999999999999.99999999"),
        make_two_record_payload(P=1, extra={"p": 1.5}, note='"q": 2'),
    ]
    malformed = [
        None,
        "",
        "null",
        "[",
        "[][]",
        "[],[]",
        "[] x",
        "[null]",
        "[1]",
        "[[]]",
        json.dumps(VALID_RECORD),
    ]
    malformed += [
        json.dumps([VALID_RECORD])[:-1],
        json.dumps([VALID_RECORD]).replace('"', "'"),
    ]
    malformed += [
        make_two_record_payload().replace("},{", "}{"),
        make_two_record_payload().replace("}]", "},]"),
    ]
    malformed += [
        make_two_record_payload(p=price)
        for price in (1.5, None, "", "1.", ".5", "-1", "1e3", "1\n", "0.123456789")
    ]
    malformed += [make_two_record_payload(a=value) for value in ("7", 7.0, 2**63, True)]
    malformed += [
        json.dumps([VALID_RECORD]) + suffix
        for suffix in ('],"x":[1', '],"closed":true}', ',"x":1', "}")
    ]
    malformed += [make_two_record_payload(M="true"), make_two_record_payload(q=3)]

    decoded_df = decode_pages(
        pages(*(page(i, payload=text) for i, text in enumerate(valid + malformed)))
    )

    assert values(rejected_pages(decoded_df), "page_id", "payload") == list(
        enumerate(malformed, len(valid))
    )
    assert values(extract_page_trades(decoded_df), "page_id") == [2, 3, 3, 4, 4]


def test_page_without_status_200_is_marked_failed():
    decoded_df = decode_pages(
        pages(page(1, trade(1), http_status=None), page(2, trade(2), http_status=429))
    )
    assert values(decoded_df, "problem", "records") == [("failed", None)] * 2


def test_out_of_range_timestamp_decodes_to_null():
    decoded_df = decode_pages(
        pages(page(1, payload=make_two_record_payload(a=8, T=2**62)))
    )
    assert values(extract_page_trades(decoded_df), "agg_trade_id", "ts") == [
        (7, at("02:30:00.123")),
        (8, None),
    ]


def test_deduplicates_trades_keeping_last_ingested_version():
    pages_df = pages(
        page(2, trade(1, price=2), trade(1, price=3)),
        page(1, trade(1)),
        page(3, trade(1), symbol="B"),
    )
    assert values(fetched_trades(decode_pages(pages_df)), "symbol", "price") == [
        ("AAA", 3),
        ("B", 100),
    ]


def test_snapshot_validation_reports_most_severe_failure():
    cases = [
        ("failed", {"http_status": 500}),
        ("malformed", {"payload": '{"asks":[["1","1"]]}'}),
        ("malformed", {"payload": '{"bids":[["1",1]],"asks":[]}'}),
        ("malformed", {"payload": '{"bids":[null],"asks":[]}'}),
        ("malformed", {"bids": [(1, 2, 3)]}),
        ("empty_side", {"asks": [], "bids": [(0, 1)]}),
        ("zero_best", {"bids": [("0.00", 1)]}),
        ("bad_level", {"bids": [(200, 1), (98, "0.0")]}),
        ("crossed", {"bids": [(102, 1)]}),
        ("ok", {"bids": [(101, 1), (500, 1)]}),
        ("ok", {"payload": '{"bids":[["1","1"]],"asks":[["2","1"]],"other":[1,2]}'}),
    ]
    decoded_df = decode_snapshots(
        snapshots(*(make_snapshot(i, **fields) for i, (_, fields) in enumerate(cases)))
    )
    assert values(validate_snapshots(decoded_df), "snapshot_id", "verdict") == [
        (i, case[0]) for i, case in enumerate(cases)
    ]
    assert values(rejected_snapshots(decoded_df), "snapshot_id") == list(range(7))


def test_preserves_level_order_when_other_side_is_empty():
    decoded_df = decode_snapshots(
        snapshots(make_snapshot(1, bids=[(1, 5), (3, 0), (1, 6)], asks=[]))
    )
    expected = [("bid", 1, 1, 5), ("bid", 2, 3, 0), ("bid", 3, 1, 6)]
    assert (
        values(explode_depth_levels(decoded_df), "side", "position", "price", "qty")
        == expected
    )


def test_invalid_refetch_does_not_replace_earlier_snapshot():
    decoded_df = decode_snapshots(
        snapshots(make_snapshot(1), make_snapshot(2), make_snapshot(3, asks=[]))
    )
    assert values(usable_snapshots(decoded_df), "snapshot_id") == [2]
