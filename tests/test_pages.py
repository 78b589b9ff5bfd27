"""Tests for page and item decoding. The malformed bodies and values are synthetic."""

import json

from tests.support.compare import values
from tests.support.tables import frame, item, page
from tidebook.operators.pages import (
    validate_pages,
    decode_pages,
    profile_fields,
    find_item_violations,
    extract_typed_items,
)
from tidebook.schemas import FEED_PAGES
from tidebook.scratch import Scratch


def create_page_df(spark, items, copies=1):
    return frame(spark, FEED_PAGES, [page(1, 1, "p0", {"items": items})] * copies)


def create_page_df_from_json(spark, *json_items):
    """Create a single-page DataFrame from items given as raw JSON strings."""
    return frame(
        spark, FEED_PAGES, [page(1, 1, "p0", f'{{"items": [{", ".join(json_items)}]}}')]
    )


def decode_item_column(spark, items, column):
    return [
        value
        for _, value in values(
            extract_typed_items(create_page_df(spark, items)), "item_pos", column
        )
    ]


def test_page_bodies_are_validated_strictly(spark):
    expected = {
        None: ("no_body", None),
        "": ("not_json", None),
        "null": ("not_json", None),
        '[{"items": []}]': ("not_json", None),
        "{'items': []}": ("not_json", None),
        '{"items": [NaN]}': ("not_json", None),
        '{"items": [], "age": NaN}': ("not_json", None),
        '{"items": [],}': ("not_json", None),
        '{"items": []}}': ("not_json", None),
        '{"items": []}, {"items": []}': ("not_json", None),
        '{"items": [], "next": {"href": NaN}}': ("not_json", None),
        '{"items": [], "next": {"href": "a"': ("not_json", None),
        '{"items": [], "next": [tre]}': ("not_json", None),
        '{"items": []}]}': ("not_json", None),
        '{"items":[]}], "x": [1': ("not_json", None),
        '{"items":[]}], "pages": [{"items":[]}': ("not_json", None),
        '{"items": [tru], "z": 1}': ("not_json", None),
        '{"items": [], "next": {"href": tru}}': ("not_json", None),
        '""': ("not_json", None),
        '{"items": 1, "a": 1, "a": 2}': ("no_items", None),
        '{"items": [], "next": {"href": "a", "rel": 1, "rel": 2}}': ("ok", "next"),
        '{"items": [], "next": {"href": {"a": 1, "a": 2}}}': ("ok", "broken"),
        '{"items": [], "\\u006Eext": null}': ("ok", "broken"),
        '{"Items": []}': ("no_items", None),
        '{"items": "[]"}': ("no_items", None),
        '\n{"cache": {"next": 1},\n "items": []}\n': ("ok", "last"),
        '{"items": [], "Next": {"href": "a"}}': ("ok", "last"),
        '{"items": [], "next": null}': ("ok", "broken"),
        '{"items": [], "next": "a"}': ("ok", "broken"),
        '{"items": [], "next": [{"href": "a"}]}': ("ok", "broken"),
        '{"items": [], "next": {"href": 5}}': ("ok", "broken"),
        '{"next": {"href": ""}, "items": []}': ("ok", "next"),
    }
    bodies = list(expected)
    pages_df = frame(
        spark, FEED_PAGES, [page(n, 1, "p0", body) for n, body in enumerate(bodies)]
    )
    for validated_df in (
        validate_pages(pages_df),
        decode_pages(pages_df, Scratch(spark))[0],
    ):
        actual = values(validated_df, "poll_id", "status", "link")
        assert {bodies[n]: (status, link) for n, status, link in actual} == expected


def test_only_falsy_buy_flags_decode_as_sell(spark):
    sell_flags = [False, 0, 0.0, None, "", [], {}]
    buy_flags = [True, 1, -0.5, "true", "false", "0", "[]", " ", [0]]
    items = [
        item(1, buy=flag, note="false", other="0") for flag in sell_flags + buy_flags
    ]
    assert decode_item_column(spark, items, "buy") == [False] * len(sell_flags) + [
        True
    ] * len(buy_flags)


def test_integer_parsing_accepts_only_signed_digits_in_range(spark):
    inputs = [7, "7", "+007", -(2**31), 2**31, 7.0, "7.0", " 7", "7\n", "٧", True, ""]
    expected = [7, 7, 7, -(2**31)] + [None] * 8
    assert (
        decode_item_column(spark, [item(1, volume=value) for value in inputs], "volume")
        == expected
    )


def test_prices_parse_as_finite_single_precision_floats(spark):
    inputs = [
        1234567.89,
        "2.5",
        ".5",
        "1E2",
        3,
        1e39,
        "NaN",
        "Infinity",
        "1d",
        "0x1p3",
        " 1",
    ]
    expected = [1234567.875, 2.5, 0.5, 100.0, 3.0] + [None] * 6
    assert (
        decode_item_column(spark, [item(1, price=value) for value in inputs], "price")
        == expected
    )


def test_string_fields_are_preserved_verbatim(spark):
    assert decode_item_column(spark, [item("007"), item(7), item(" é ")], "id") == [
        "007",
        "7",
        " é ",
    ]


def test_violations_distinguish_missing_from_null(spark):
    items = [
        item(1, stationID=None, buy=None),
        item(2, without="stationID"),
        item(3, issued=None),
        item(12_345_678_901, type="x"),
    ]
    violations_df = find_item_violations(create_page_df(spark, items, copies=2))
    assert values(violations_df, "item_pos", "field_name", "problem") == [
        (1, "stationID", "missing"),
        (2, "issued", "null"),
        (3, "id", "too_long"),
        (3, "type", "unconvertible"),
    ]


def test_non_object_item_reports_all_fields_missing_without_affecting_others(spark):
    items = [5, None, [item(1)], json.dumps(item(2)), item(3)]
    counts_df = (
        find_item_violations(create_page_df(spark, items))
        .groupBy("item_pos", "problem")
        .count()
    )
    assert values(counts_df, "item_pos", "problem", "count") == [
        (n, "missing", 10) for n in range(4)
    ]


def test_profile_counts_top_level_fields_of_deduplicated_pages(spark):
    items = [{"id": 1, "ID": {"id": 2}}, {"id": "1"}, {"id": 1.5, "a.b": None}]
    profile_df = profile_fields(create_page_df(spark, items, copies=3))
    assert values(profile_df, "field_name", "json_type", "known", "item_count") == [
        ("ID", "object", False, 1),
        ("a.b", "null", False, 1),
        ("id", "number", True, 2),
        ("id", "string", True, 1),
    ]


def test_numeric_literals_are_preserved_and_prices_are_rounded_once(spark):
    page_df = create_page_df_from_json(
        spark,
        '{"id":1.50000000000,"duration":1e2,"price":16777217.0000000001,"issued":"\\"id\\":1.0}"}',
        '{"\\u0069d" : 12345678.5 , "duration": -0, "price": 16777217, "issued": 1E+400}',
    )
    assert values(
        extract_typed_items(page_df), "id", "duration", "price", "issued_date"
    ) == [
        ("1.50000000000", "1e2", 16777218, '"id":1.0}'),
        ("12345678.5", "-0", 16777216, "1E+400"),
    ]
    assert values(
        find_item_violations(page_df).filter("problem = 'too_long'"), "item_pos"
    ) == [0]


def test_numeric_literals_are_preserved_on_page_without_unicode_escapes(spark):
    page_df = create_page_df_from_json(
        spark,
        '{"id":1.50,"duration":1e2,"price":16777217.0000000001,"issued":"\\"id\\":1.0}"}',
        '{"id" : 12345678.5 , "duration": -0, "price": 16777217, "issued": 1E+400}',
    )
    assert values(
        extract_typed_items(page_df), "id", "duration", "price", "issued_date"
    ) == [
        ("1.50", "1e2", 16777218, '"id":1.0}'),
        ("12345678.5", "-0", 16777216, "1E+400"),
    ]


def test_duplicate_key_in_ignored_field_has_no_effect(spark):
    item_json = '{"buy": "false", "extra": {"a": 1, "a": 2}}'
    page_df = create_page_df_from_json(
        spark, item_json, '{"zz": "x", "{": [], "zz": 1e400}', json.dumps(item_json)
    )
    assert values(extract_typed_items(page_df), "item_pos", "buy") == [
        (0, True),
        (1, False),
        (2, False),
    ]
    assert values(profile_fields(page_df), "field_name", "json_type", "item_count") == [
        ("buy", "string", 1),
        ("extra", "object", 1),
        ("zz", "number", 1),
        ("{", "array", 1),
    ]


def test_parses_very_long_strings_and_arrays(spark):
    page_df = create_page_df(
        spark, [item(1, note='{"\n' * 100_000, more=["{"] + [1.5] * 100_000)]
    )
    assert (
        values(extract_typed_items(page_df), "id") == ["1"]
        and profile_fields(page_df).count() == 12
    )
