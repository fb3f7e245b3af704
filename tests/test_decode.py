from __future__ import annotations

from conftest import at, iso, records_df, tick_json

from tickwright.operators.decode import decode_ticks, quarantine, valid_ticks
from tickwright.operators.encode import encode_messages


def _decode(spark, values):
    rows = [(0, i, i, v if v is None or isinstance(v, bytes) else v.encode()) for i, v in enumerate(values)]
    return {r["offset"]: r for r in decode_ticks(records_df(spark, rows)).collect()}


def test_decode_fields_and_corrupt_flags(spark):
    # Made-up payloads, some deliberately malformed, covering each decoding rule.
    out = _decode(
        spark,
        [
            '{"symbol":"A","price":1,"x":2}',
            '{"symbol":"A"}',
            '{"symbol":"A","price":"abc"}',
            "junk",
            None,
            "",
            "null",
            "[1, 2, 3]",
            '{"symbol": "',
            '{"volume":"5","symbol":"Q","price":2.5}',
            '{"symbol":"N","price":NaN,"timestamp":"2025-02-27T10:00:00"}',
        ],
    )
    assert (out[0].symbol, out[0].price, out[0].corrupt) == ("A", 1.0, False)
    assert (out[1].symbol, out[1].price, out[1].corrupt) == ("A", None, False)
    assert (out[2].symbol, out[2].price, out[2].corrupt) == ("A", None, True)
    for i in (3, 5, 6, 7, 8):
        assert out[i].symbol is None and out[i].price is None and out[i].corrupt, i
    assert out[4].symbol is None and out[4].corrupt is False
    assert (out[9].symbol, out[9].price, out[9].volume, out[9].corrupt) == ("Q", 2.5, None, True)
    assert out[10].ts is not None and out[10].valid is False


def test_wrongly_typed_fields_are_null_and_corrupt(spark):
    # Made-up payloads, each with one field of a wrong type or something after the object.
    good = '{"symbol":"A","price":1.5,"timestamp":"2025-02-27T10:00:00"}'
    out = _decode(
        spark,
        [
            '{"symbol":7,"price":1.5,"timestamp":"2025-02-27T10:00:00"}',
            '{"symbol":{"a":1},"price":1.5,"timestamp":"2025-02-27T10:00:00"}',
            '{"symbol":"A","price":1.5,"timestamp":20250227}',
            '{"symbol":"A","price":"NaN","timestamp":"2025-02-27T10:00:00"}',
            good + " junk",
            good + good,
            '{"symbol":null,"price":1.5,"timestamp":null}',
            '{"symbol":"{A}","price":1.5,"timestamp":"2025-02-27T10:00:00","more":{"x":[1]}}',
            '{"\\u0073ymbol" : 7,"price":1.5,"timestamp":"2025-02-27T10:00:00"}',
            '{"symbol":"say \\"A\\"","price":1.5,"timestamp":"2025-02-27T10:00:00"}',
            '{"symbol":"A\'s","price":1.5,"timestamp":  true}',
        ],
    )
    assert [(out[i].symbol, out[i].price, out[i].timestamp is None) for i in range(6)] == [
        (None, 1.5, False),
        (None, 1.5, False),
        ("A", 1.5, True),
        ("A", None, False),
        (None, None, True),
        (None, None, True),
    ]
    assert all(out[i].corrupt and not out[i].valid for i in range(6))
    assert (out[6].symbol, out[6].corrupt, out[6].valid) == (None, False, False)
    assert (out[7].symbol, out[7].corrupt, out[7].valid) == ("{A}", False, True)
    assert (out[8].symbol, out[8].corrupt) == (None, True)
    assert (out[9].symbol, out[9].corrupt, out[9].valid) == ('say "A"', False, True)
    assert (out[10].symbol, out[10].timestamp, out[10].corrupt) == ("A's", None, True)


def test_event_time_forms(spark):
    texts = ["2025-02-27T10:00:00", "2025-02-27T10:00:00.123456", "x", "2025-02-27", "2025-02-27T10:00:00.1234567", "2025-02-27T10:00:00Z"]
    vals = [f'{{"symbol":"A","price":1,"timestamp":"{t}"}}' for t in texts]
    out = _decode(spark, vals)
    assert out[0].ts == at(36000).replace(tzinfo=None)
    assert out[1].ts == at(36000.123456).replace(tzinfo=None)
    assert [out[i].ts for i in (2, 3, 4, 5)] == [None] * 4
    assert not any(out[i].corrupt for i in range(6))


def test_decoding_ignores_session_time_zone(spark):
    rec = records_df(spark, [(0, 0, 0, tick_json("A", 1.0, 5))])
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        micros = decode_ticks(rec).selectExpr("unix_micros(ts) AS m").first().m
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert micros == int(at(5).timestamp() * 1_000_000)


def test_copies_are_kept_once(spark):
    v = tick_json("A", 1.0, 1)
    rec = records_df(spark, [(0, 7, 1, v), (0, 7, 1, v), (1, 7, 1, v)])
    assert decode_ticks(rec).count() == 2
    assert valid_ticks(rec).count() == 2


def test_quarantine_reasons(spark):
    # Made-up bad records, one per reason, plus one valid tick that must not appear.
    rows = [
        (0, 0, 0, None),
        (0, 1, 0, b"junk"),
        (0, 2, 0, b'{"price": 1, "timestamp": "' + iso(1).encode() + b'"}'),
        (0, 3, 0, b'{"symbol": "A", "price": 1, "timestamp": "yesterday"}'),
        (0, 4, 0, b'{"symbol": "A", "price": "12.34", "timestamp": "' + iso(1).encode() + b'"}'),
        (0, 5, 0, b'{"symbol": "A", "price": NaN, "timestamp": "' + iso(1).encode() + b'"}'),
        (0, 6, 0, tick_json("A", 1.0, 1)),
        (0, 1, 0, b"junk"),
    ]
    got = {r["offset"]: (r["reason"], r["value"]) for r in quarantine(records_df(spark, rows)).collect()}
    assert {k: v[0] for k, v in got.items()} == {
        0: "null_value",
        1: "not_object",
        2: "no_symbol",
        3: "bad_time",
        4: "bad_price",
        5: "bad_price",
    }
    assert got[0][1] is None and got[1][1] == "junk"


def test_encode_round_trip(spark):
    rec = records_df(
        spark,
        [(0, 0, 0, tick_json("A", 237.3, 1.5)), (0, 1, 0, b'{"symbol":"B","price":0.1,"timestamp":"' + iso(2).encode() + b'"}')],
    )
    ticks = valid_ticks(rec)
    msgs = encode_messages(ticks, keep=("partition", "offset"))
    values = {r.offset: (r.key, r.value) for r in msgs.collect()}
    assert values[1][1] == '{"symbol":"B","price":0.1,"volume":null,"timestamp":"2025-02-27T00:00:02.000000"}'
    back = msgs.selectExpr("partition", "offset", "CAST(value AS BINARY) AS value", "timestamp('2025-01-01') AS timestamp")
    again = {r.offset: (r.symbol, r.price, r.volume, r.ts) for r in valid_ticks(back).collect()}
    orig = {r.offset: (r.symbol, r.price, r.volume, r.ts) for r in ticks.collect()}
    assert again == orig
    assert all(values[o][0] == orig[o][0] for o in orig)
